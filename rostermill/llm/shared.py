"""Helpers shared by the corpus operators: shared-folder tables and vectorised word hashing."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextvars import ContextVar, Token
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rostermill.session import require_checkpoint_dir
from rostermill.tables import read_table

__all__ = ["Words", "blocks", "mix", "read_table", "runs_hash", "saved", "saved_result", "shared_folder", "utf8", "words_of"]

#: Text handled at once by the word-level operators; a longer single text is handled alone. They need
#: several numbers of eight bytes for each byte of it.
BLOCK_BYTES = 2 << 20
_CHUNK = 1 << 19
_BASE, _STEP = np.uint64(0x9E3779B97F4A7C15 | 1), np.uint64(0xD6E8FEB86659FD93 | 1)


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder name, unique to this call, below the shared folder of the session's checkpoints."""
    return f"{require_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    Cuts the lineage: later steps survive lost executors by rereading the
    table, and work done in Python is not repeated.
    """
    path = shared_folder(df.sparkSession, name)
    if (made := _on_the_way.get()) is not None:
        made.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Folders of the tables saved since the innermost ``saved_result`` began.
_on_the_way: ContextVar[list[str] | None] = ContextVar("tables saved on the way", default=None)


def saved_result(spark: SparkSession, make: Callable[[], DataFrame], name: str) -> DataFrame:
    """Save what ``make`` returns, then remove the tables that it saved on the way.

    Nothing else may read those tables afterwards.
    """
    made: list[str] = []
    before = _on_the_way.set(made)
    try:
        result = saved(make(), name)
    finally:
        _on_the_way.reset(before)
    kept = made.pop()
    if before.old_value not in (Token.MISSING, None):
        before.old_value.append(kept)
    for path in made:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    return result


def blocks(batch: pa.RecordBatch, column: str, most: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices whose texts hold at most ``most`` bytes together (or one text)."""
    if not batch.num_rows:
        return
    _, ends, _ = utf8(batch.column(column))
    begin = 0
    while begin < batch.num_rows:
        end = max(begin + 1, int(np.searchsorted(ends, ends[begin] + most, "right")) - 1)
        yield batch.slice(begin, end - begin)
        begin = end


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bytes, offsets, valid) of a string column without copying the text; a null text has no bytes."""
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64), np.zeros(0, bool)
    if column.null_count:
        valid = column.is_valid().to_numpy(zero_copy_only=False)
        column = column.fill_null("")
    else:
        valid = np.ones(len(column), bool)
    _, offsets, data = column.buffers()
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    ends = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    text = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if data is not None else np.zeros(0, np.uint8)
    return text, ends - ends[0], valid


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


def _inverse(x: np.uint64) -> np.uint64:
    return np.uint64(pow(int(x), -1, 1 << 64))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_POW, _INV = _powers(_BASE, _CHUNK), _powers(_inverse(_BASE), _CHUNK)


class Words(NamedTuple):
    """Words of several texts in order: text number, byte range in the block and 64-bit hash."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def words_of(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Runs of bytes other than space and 0x09-0x0D, never across two texts, with a hash of each."""
    n = len(data)
    solid = np.ones(n + 1, bool)
    solid[:n] = (data != 32) & ((data < 9) | (data > 13))
    solid[n] = False
    begins = np.zeros(n + 1, bool)
    begins[offsets] = True
    first = solid.copy()
    first[1:] &= ~solid[:-1] | begins[1:]
    start = np.flatnonzero(first)
    last = solid[:n] & (~solid[1:] | begins[1:])
    end = np.flatnonzero(last) + 1
    text = np.searchsorted(offsets, start, "right") - 1
    hashes = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(end, start[i] + _CHUNK, "right")))
        a, b = start[i], end[j - 1]
        if b - a > _CHUNK:  # one very long word
            pw, inv = _powers(_BASE, b - a), _powers(_inverse(_BASE), b - a)
        else:
            pw, inv = _POW, _INV
        sums = np.zeros(b - a + 1, np.uint64)
        np.cumsum(_BYTE[data[a:b]] * pw[: b - a], out=sums[1:])
        s, e = start[i:j] - a, end[i:j] - a
        hashes[i:j] = (sums[e] - sums[s]) * inv[s]
        i = j
    return Words(text, start, end, mix(hashes + (end - start).astype(np.uint64)))


def runs_hash(values: np.ndarray, k: int) -> np.ndarray:
    """Hash of every run of ``k`` consecutive values (len(values) - k + 1 of them)."""
    if len(values) < k:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(values) - k + 1, np.uint64)
    for i in range(k):
        out = out * _STEP + values[i : i + len(out)]
    return mix(out)
