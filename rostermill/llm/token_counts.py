"""Token counts of whole texts, huge ones encoded in overlapping chunks that are spliced exactly."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostermill.llm.codec import Codec, codec, default_tokenizer, stable

CHUNK_CHARS = 1 << 15
OVERLAP_CHARS = 256


def encode_spliced(coder: Codec, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS,
                   emit: Callable[[np.ndarray], None] | None = None) -> int:
    """Encode ``text`` in overlapping chunks; gives its tokens to ``emit`` in pieces and returns their number.

    Neighbouring chunks share ``overlap`` characters. They are joined at a place
    in the shared part that is stable (see ``codec.stable``) and at which both
    encodings have a token edge, found from the tokens' byte offsets. Where
    the shared part has no such place, it is doubled; where it would reach the
    start of the left chunk, that chunk grows instead. So the tokens always
    equal those of the whole text, and memory is bounded by the chunk unless
    a text has no white space.
    """
    total, begin, end = 0, 0, min(len(text), chunk)
    left = coder.encode(text[begin:end])
    while end < len(text):
        width, joined = overlap, False
        while not joined and (start := end - width) > begin:
            stop = min(len(text), start + max(chunk, 2 * width))
            right = None
            for at in range(start + 1, end):
                if not stable(text, at):
                    continue
                if right is None:
                    right = coder.encode(text[start:stop])
                    edges_left = np.cumsum(coder.widths[left[::-1]])
                    edges_right = np.cumsum(coder.widths[right])
                before, after = len(text[start:at].encode()), len(text[at:end].encode())
                i, j = np.searchsorted(edges_left, after), np.searchsorted(edges_right, before)
                if i < len(left) and edges_left[i] == after and j < len(right) and edges_right[j] == before:
                    head = left[: len(left) - 1 - i]
                    total += len(head)
                    if emit:
                        emit(head)
                    left, begin, end, joined = right[j + 1 :], at, stop, True
                    break
            width *= 2
        if not joined:
            end = min(len(text), end + max(chunk, end - begin))
            left = coder.encode(text[begin:end])
    if emit:
        emit(left)
    return total + len(left)


def n_tokens(text: Column, tokenizer: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> Column:
    """Number of tokens of a text column; null and empty texts have none."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        coder = codec(tokenizer)
        return pd.Series([encode_spliced(coder, t, chunk, overlap) if t else 0 for t in texts], dtype="int64")

    return count(text)


def count_tokens(docs: DataFrame, tokenizer: str | None = None, limit: int = 1024, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Bytes, tokens and whether a text is over ``limit`` tokens, for every row of ``docs``.

    One pass without a shuffle. A null text counts as empty (0 bytes, 0 tokens);
    repeated rows are kept; other columns of ``docs`` are left out.
    Returns (<id_col>, n_bytes, n_tokens, over_limit).
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(
        id_col, F.octet_length(text).cast("long").alias("n_bytes"),
        n_tokens(F.col(text_col), tokenizer or default_tokenizer()).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
