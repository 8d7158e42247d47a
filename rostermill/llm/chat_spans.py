"""Chat formatting with any template, whose turns are located from the rendered text alone.

The template is a black box: a function from a list of (role, text) turns to one
string. Rendering one turn more each time and comparing consecutive outputs
shows which characters each turn added, and whether the template rewrote what
was there before.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

Turns = list[tuple[str, str]]
Template = Callable[[Turns], str]

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: str) -> str:
    r"""Break up control strings: ``<|`` becomes ``<\|``, and ``<\|`` becomes ``<\\|``, and so on."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def marked_turns(turns: Turns) -> str:
    """The default template: each turn between a start mark with its role and an end mark, control strings escaped."""
    return "".join(f"{START}{escape(role)}\n{escape(text)}{END}\n" for role, text in turns)


def locate_turns(template: Template, turns: Turns) -> tuple[str, list[dict], bool]:
    """(output, spans, rewritten) of a conversation.

    A span tells where a turn's addition begins and ends in the output and
    where its text stands in it. The text's place is found by rendering the
    turn with two other texts: what both share before and after is the frame.
    ``rewritten`` tells that some turn changed earlier output; spans of
    such a conversation are those of the common beginning and should not be
    trained on.
    """
    before, spans, rewritten, frames = template([]), [], False, {}
    for i, (role, text) in enumerate(turns):
        after = template(turns[: i + 1])
        if not after.startswith(before):
            rewritten = True
            begin = len(os.path.commonprefix([before, after]))
        else:
            begin = len(before)
        added = after[begin:]
        head, tail = frames.get(role, ("", None))
        if tail is None or not added.startswith(head) or not added.endswith(tail):
            one, two = (template([*turns[:i], (role, x)])[begin:] for x in ("0", "1"))
            head = os.path.commonprefix([one, two])
            tail = os.path.commonprefix([one[::-1], two[::-1]])[::-1]
            frames[role] = head, tail
        spans.append({"role": role, "begin": begin, "end": len(after), "text_begin": begin + len(head),
                      "text_end": max(begin + len(head), len(after) - len(tail))})
        before = after
    return before, spans, rewritten


SPANS = "array<struct<role:string, begin:long, end:long, text_begin:long, text_end:long, loss:boolean>>"
_SPANS = pa.list_(pa.struct([("role", pa.string()), *((x, pa.int64()) for x in ("begin", "end", "text_begin", "text_end")),
                             ("loss", pa.bool_())]))


def format_conversations(rows: DataFrame, template: Template = marked_turns, learned: tuple[str, ...] = ("assistant",)
                         ) -> DataFrame:
    """Format every conversation of ``rows`` (conv_id, turn, role, text).

    Turns go by ``turn``, nulls first; rows with the same turn all stay, by role and
    text. A null role or text is empty; rows without conv_id form one conversation. ``loss`` marks texts of the ``learned`` roles in
    conversations that the template did not rewrite. A conversation is
    one training text, so its turns meet in one row; other columns are left out.
    Returns (conv_id, formatted, spans, rewritten).
    """
    empty = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    grouped = rows.select("conv_id", "turn", empty("role"), empty("text")).groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, found, changed = [], [], []
            for turns in batch.column(1).to_pylist():
                text, spans, rewritten = locate_turns(template, [(t["role"], t["text"]) for t in turns])
                texts.append(text)
                found.append([{**s, "loss": not rewritten and s["role"] in learned} for s in spans])
                changed.append(rewritten)
            yield pa.record_batch([batch.column(0), pa.array(texts, pa.string()), pa.array(found, _SPANS), pa.array(changed, pa.bool_())],
                                  names=["conv_id", "formatted", "spans", "rewritten"])

    return grouped.mapInArrow(run, StructType([
        rows.schema["conv_id"], *StructType.fromDDL(f"formatted string, spans {SPANS}, rewritten boolean")]))


def read_back(formatted: DataFrame) -> DataFrame:
    """Turns and learned texts as text formatted by ``marked_turns`` holds them, control strings restored.

    Returns (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars); the first
    digest is of role, newline, text, newline of every turn, the second of the texts under the loss mask.
    """
    piece = lambda a, b: F.substr(F.col("formatted"), (a + 1).cast("int"), (b - a).cast("int"))
    cut = lambda s: piece(s["text_begin"], s["text_end"])
    role = lambda s: plain(piece(s["begin"] + len(START), s["text_begin"] - 1))
    plain = lambda c: F.regexp_replace(c, r"<(\\*)\\\|", r"<$1|")
    turns = F.transform("spans", lambda s: F.concat(role(s), F.lit("\n"), plain(cut(s)), F.lit("\n")))
    learned = F.transform(F.filter("spans", lambda s: s["loss"]), lambda s: plain(cut(s)))
    return formatted.select("conv_id", "formatted", F.size("spans").cast("long").alias("n_turns"),
                            F.array_join(turns, "").alias("_turns"), F.array_join(learned, "").alias("_loss")).select(
        "conv_id", "n_turns", F.sha2("_turns", 256).alias("turns_sha256"),
        F.char_length("_loss").cast("long").alias("loss_chars"), F.sha2("_loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
