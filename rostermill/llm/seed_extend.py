"""Removal of repeated passages across documents, found by seeds that are extended.

A seed is a run of 8 words. Winnowing picks, in every window of 20 words, the seed
with the smallest hash, so two equal windows always pick the same seed at the
same place. Documents therefore meet on the seeds they picked, and around a
common seed the match is extended both ways through the windows that picked it.
Neighbouring windows join up to maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from rostermill.llm.shared import blocks, mix, runs_hash, utf8, words_of

WINDOW = 20
SEED = 8
#: Text within which repeats are settled before the shuffle: the more, the less is shuffled.
SETTLED_BYTES = 6 << 20
#: Text whose words are hashed at once.
HASHED_BYTES = 1 << 20
#: A seed picked by more than one document in so many is dealt out window by window.
COMMON_SHARE = 500
#: Bound on the number of such seeds told to all tasks (8 MB); the most common ones come first.
COMMON_SEEDS = 1 << 20


def picked_seeds(texts: pa.Array, window: int = WINDOW, seed: int = SEED) -> tuple[np.ndarray, ...]:
    """(text, start, seed, window) of every window of ``window`` words: its text, the number of its first
    word in that text, and the hashes of the seed that it picks and of all its words.

    Hashing takes far more memory than what it returns, so it goes through the texts part by part."""
    found, done = [_picked_seeds(texts[:0], window, seed)], 0
    for part in blocks(pa.record_batch([texts], names=["text"]), "text", HASHED_BYTES):
        text, *others = _picked_seeds(part.column(0), window, seed)
        found.append((text + done, *others))
        done += part.num_rows
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def _picked_seeds(texts: pa.Array, window: int, seed: int) -> tuple[np.ndarray, ...]:
    data, offsets, _ = utf8(texts)
    words = words_of(data, offsets)
    whole = runs_hash(words.hash, window)
    if not len(whole):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), whole, whole
    text = words.text[: len(whole)]
    inside = text == words.text[window - 1 :]
    seeds = runs_hash(words.hash, seed)
    views = np.lib.stride_tricks.sliding_window_view(seeds, window - seed + 1)
    n = np.bincount(words.text, minlength=len(texts))
    start = np.arange(len(whole)) - (np.cumsum(n) - n)[text]
    return text[inside], start[inside], views.min(1)[inside], whole[inside]


def _earlier(key: np.ndarray, doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(repeated, first): whether a row's key has an earlier row at another place, and the row that comes first.

    Rows must come in the order of document and start.
    """
    order = np.argsort(key, kind="stable")
    new = np.ones(len(key), bool)
    new[1:] = key[order][1:] != key[order][:-1]
    first = np.empty(len(key), np.int64)
    first[order] = order[np.flatnonzero(new)][np.cumsum(new) - 1]
    return (doc[first] != doc) | (start[first] != start), first


def _runs(doc: np.ndarray, start: np.ndarray, *same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(begin, length) of runs of consecutive windows of one document that agree in ``same``."""
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1)
    for x in same:
        new[1:] |= x[1:] != x[:-1]
    begin = np.flatnonzero(new)
    return begin, np.diff(np.append(begin, len(doc)))


def _by_id(batch: pa.RecordBatch) -> pa.RecordBatch:
    batch = batch.filter(batch.column(0).is_valid())
    return batch.take(pa.array(np.argsort(batch.column(0).to_numpy(zero_copy_only=False), kind="stable")))


def _common_seeds(docs: DataFrame, window: int, seed: int) -> np.ndarray:
    """Seeds that more than one document in COMMON_SHARE picks in ever new surroundings.

    They decide only how the work is dealt out, so counting what repeats within
    blocks of documents is enough.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in blocks(whole, "text", SETTLED_BYTES):
                text, start, picked, _ = picked_seeds(batch.column(1), window, seed)
                begin, _ = _runs(text, start, picked)
                known, n = np.unique(picked[begin], return_counts=True)
                often = n > max(2, batch.num_rows // COMMON_SHARE)
                yield pa.record_batch([pa.array(known[often].view(np.int64)), pa.array(n[often].astype(np.int64))],
                                      names=["seed", "n"])

    found = docs.mapInArrow(run, "seed long, n long").groupBy("seed").agg(F.sum("n").alias("n"))
    rows = found.filter(F.col("n") > docs.count() // COMMON_SHARE).orderBy(F.desc("n"), "seed").limit(COMMON_SEEDS)
    return np.sort(rows.select("seed").toArrow().column(0).to_numpy().view(np.uint64))


def repeated_windows(docs: DataFrame, window: int = WINDOW, seed: int = SEED) -> DataFrame:
    """Windows of (id, text) whose words also start earlier: (id, start, windows), maximal runs of such windows.

    Earlier means in a document with a smaller id, or further ahead in the same
    one. What repeats within a block of documents is settled before the shuffle,
    which then gets each distinct window once per block. Seeds that are common
    in changing surroundings are split by window, so no task gets them whole.
    """
    common = docs.sparkSession.sparkContext.broadcast(_common_seeds(docs, window, seed))
    fields = ["key", "id", "start", "settled", "windows"]

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in map(_by_id, blocks(whole, "text", SETTLED_BYTES)):
                text, start, picked, words = picked_seeds(batch.column(1), window, seed)
                if not len(text):
                    continue
                ids = batch.column(0).to_numpy()
                again, _ = _earlier(words, ids[text], start)
                spread = np.isin(picked, common.value)
                key = np.where(again, 0, np.where(spread, mix(words), picked))
                begin, length = _runs(text, start, again, key)
                key = np.where(again[begin], mix(words[begin]), key[begin])
                sizes = np.where(again[begin], 8, 8 * length)
                values = np.where(np.repeat(again[begin], length), 0, words)
                values[begin[again[begin]]] = length[again[begin]]
                kept = np.ones(len(values), bool)
                kept[np.repeat(again[begin], length)] = False
                kept[begin] = True
                ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                yield pa.record_batch([
                    pa.array(key.view(np.int64)), pa.array(ids[text[begin]]), pa.array(start[begin].astype(np.int32)),
                    pa.array(again[begin]),
                    pa.Array.from_buffers(pa.binary(), len(begin), [None, pa.py_buffer(ends), pa.py_buffer(values[kept])])],
                    names=fields)

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, held = None, [np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)]
        for batch in batches:
            if not batch.num_rows:
                continue
            key, ids, start = (batch.column(i).to_numpy() for i in range(3))
            settled = batch.column(3).to_numpy(zero_copy_only=False)
            ends = np.frombuffer(batch.column(4).buffers()[1], np.int32)[batch.column(4).offset :][: len(key) + 1] // 8
            values = np.frombuffer(batch.column(4).buffers()[2], np.uint64)
            done = pa.record_batch([pa.array(ids[settled]), pa.array(start[settled]),
                                    pa.array(values[ends[:-1][settled]].astype(np.int32))], names=["id", "start", "windows"])
            n = np.where(settled, 0, np.diff(ends))
            row = np.repeat(np.arange(len(key)), n)
            place = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            full = values[ends[row] + place]
            if last != key[0]:
                held = [x[:0] for x in held]
            full, doc, at = (np.concatenate(x) for x in zip(held, (full, ids[row], start[row] + place)))
            again, first = _earlier(full, doc, at)
            new = np.arange(len(held[0]), len(full))
            hit = new[again[new]]
            last = key[-1]
            same = np.concatenate([np.full(len(held[0]), key[0] == last), key[row] == last])
            kept = np.flatnonzero(same & (first == np.arange(len(full))))
            held = [full[kept], doc[kept], at[kept]]
            begin, length = _runs(doc[hit], at[hit])
            yield done
            yield pa.record_batch([pa.array(doc[hit][begin]), pa.array(at[hit][begin].astype(np.int32)),
                                   pa.array(length.astype(np.int32))], names=["id", "start", "windows"])

    kind = docs.schema["id"].dataType.simpleString()
    picked = docs.mapInArrow(pick, f"key long, id {kind}, start int, settled boolean, windows binary")
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return picked.repartition(tasks, "key").sortWithinPartitions("key", "id", "start").mapInArrow(
        extend, f"id {kind}, start int, windows int")


def remove_repeats(docs: DataFrame, window: int = WINDOW, seed: int = SEED, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Cut every passage of at least ``window`` words that also starts earlier in the corpus.

    Returns the columns of ``docs`` with the text cut, and n_words and n_removed, names that no column may have. Words are
    runs of characters other than space and 0x09-0x0D; a removed word goes with the
    white space after it, everything else stays as it was. All windows are judged on the given
    texts. A null text stays null and has no words; a row without id is left as it is. Copies of a row
    (same id and text) do not count as repeats of each other.
    """
    spans = (repeated_windows(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), window, seed)
             .groupBy(F.col("id").alias("_span_id")).agg(F.collect_list(F.struct("start", "windows")).alias("_spans")))
    joined = docs.join(spans.hint("shuffle_hash"), F.col(id_col) == F.col("_span_id"), "left").drop("_span_id")
    names = docs.columns
    at = names.index(text_col)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in blocks(whole, text_col):
                data, offsets, valid = utf8(batch.column(at))
                words = words_of(data, offsets)
                n = np.bincount(words.text, minlength=batch.num_rows)
                begin = np.cumsum(n) - n
                change = np.zeros(len(words.start) + 1, np.int64)
                spans = batch.column(batch.num_columns - 1)
                row = np.repeat(np.arange(batch.num_rows), spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                                .astype(np.int64))
                flat = spans.flatten()
                if len(row):
                    a = begin[row] + flat.field(0).to_numpy()
                    np.add.at(change, a, 1)
                    np.add.at(change, a + flat.field(1).to_numpy() + window - 1, -1)
                gone = np.cumsum(change[:-1]) > 0
                removed = np.bincount(words.text, gone, batch.num_rows).astype(np.int64)
                # a removed word's bytes reach to the next word of its text, or to the text's end
                ends = offsets[words.text + 1]
                more = np.flatnonzero(words.text[1:] == words.text[:-1]) if len(ends) else np.zeros(0, np.int64)
                ends[more] = words.start[more + 1]
                mark = np.zeros(len(data) + 1, np.int8)
                np.add.at(mark, words.start[gone], 1)
                np.add.at(mark, ends[gone], -1)
                kept = np.cumsum(mark[:-1], dtype=np.int8) == 0
                sizes = np.concatenate([[0], np.cumsum(kept)])[offsets]
                mask = None if valid.all() else pa.array(valid).buffers()[1]
                text = pa.Array.from_buffers(pa.large_string(), batch.num_rows, [
                    mask, pa.py_buffer(sizes.astype(np.int64)), pa.py_buffer(data[kept])]).cast(batch.column(at).type)
                columns = [text if i == at else c for i, c in enumerate(batch.columns[:-1])]
                yield pa.record_batch([*columns, pa.array(n.astype(np.int64)), pa.array(removed)],
                                      names=[*names, "n_words", "n_removed"])

    return joined.mapInArrow(cut, StructType([*docs.schema, StructField("n_words", LongType()), StructField("n_removed", LongType())]))
