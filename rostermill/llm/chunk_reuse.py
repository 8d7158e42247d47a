"""BPE encoding that encodes content-defined chunks once and repairs the joins between them."""

from __future__ import annotations

import hashlib
from collections import OrderedDict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from rostermill.llm.codec import Codec, codec, default_tokenizer, stable
from rostermill.llm.shared import mix, utf8

#: A chunk ends where the rolling hash of the last 16 bytes has its low bits at zero: every 1024 bytes on average.
CHUNK_MASK = 1023
#: Bytes of token arrays that a Python worker keeps for reuse.
KEPT_BYTES = 96 << 20
_GEAR = mix(np.arange(1000, 1256, dtype=np.uint64)).astype(np.uint32)


def chunk_ends(data: np.ndarray, mask: int = CHUNK_MASK) -> np.ndarray:
    """Byte positions at which chunks end, decided by the 16 bytes before each only.

    Equal passages are therefore cut alike in whatever text they stand. A cut
    never splits a character.
    """
    h = _GEAR[data]
    for step in (1, 2, 4, 8):  # the sum over 16 bytes, each weighted by its distance
        h[step:] += h[:-step] << np.uint32(step)
    ends = np.flatnonzero((h >> np.uint32(8)) & np.uint32(mask) == 0) + 1
    ends = ends[ends < len(data)]
    while len(inside := np.flatnonzero((data[ends] & 0xC0) == 0x80)):
        ends[inside] += 1
        ends = np.unique(ends[ends < len(data)])
    return ends


class Reused:
    """Encodes texts chunk by chunk and keeps the tokens of chunks met before."""

    def __init__(self, coder: Codec, keep: int = KEPT_BYTES):
        self.coder, self.keep, self.held = coder, keep, 0
        self.known: OrderedDict[bytes, tuple[int, int, np.ndarray]] = OrderedDict()
        self.hits = 0

    def chunk(self, part: bytes) -> tuple[int, int, np.ndarray]:
        """(from, to, tokens): the tokens of ``part`` between its first and last stable token edge."""
        key = xxhash.xxh3_128_digest(part)
        if key in self.known:
            self.hits += 1
            self.known.move_to_end(key)
            return self.known[key]
        text = part.decode()
        ids = self.coder.encode(text)
        edges = np.cumsum(self.coder.widths[ids])
        found = []
        for places in (range(1, len(text)), range(len(text) - 1, 0, -1)):
            for at in places:
                if stable(text, at):
                    byte = len(text[:at].encode())
                    i = int(np.searchsorted(edges, byte))
                    if edges[i] == byte:
                        found.append((byte, i + 1))
                        break
        out = (len(part), len(part), ids[:0]) if len(found) < 2 else (
            found[0][0], found[1][0], ids[found[0][1] : found[1][1]].astype(np.uint32))
        self.known[key] = out
        self.held += out[2].nbytes + 200
        while self.held > self.keep:
            self.held -= self.known.popitem(last=False)[1][2].nbytes + 200
        return out

    def encode(self, text: bytes, ends: np.ndarray) -> np.ndarray:
        """Tokens of a whole text: those of its chunks, with the text around each join encoded anew.

        What is encoded anew reaches from the last stable edge before a join to
        the first one after it. A chunk without such an edge goes into it whole,
        so it widens until both sides agree with the encoding of the whole text.
        """
        pieces, waiting, begin = [], b"", 0
        for end in [*ends.tolist(), len(text)]:
            part, begin = text[begin:end], end
            first, last, ids = self.chunk(part)
            waiting += part[:first]
            if first < len(part):
                pieces += [self.coder.encode(waiting.decode()), ids]
                waiting = part[last:]
        if waiting:
            pieces.append(self.coder.encode(waiting.decode()))
        return np.concatenate(pieces) if pieces else np.zeros(0, np.uint32)


_reused: dict[str, Reused] = {}


def encode_texts(column: pa.Array, tokenizer: str, mask: int = CHUNK_MASK) -> Iterator[np.ndarray]:
    """Tokens of every text of an Arrow column; null gives none. The worker's known chunks serve all its tasks."""
    if tokenizer not in _reused:
        _reused[tokenizer] = Reused(codec(tokenizer))
    coder = _reused[tokenizer]
    data, offsets, _ = utf8(column)
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        yield coder.encode(data[a:b].tobytes(), chunk_ends(data[a:b], mask))


def encode_documents(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Token ids of every document: (<id_col>, ids array<int>); a null text counts as empty.

    Needs no shuffle. Chunks that documents share (copies, boilerplate,
    quoted passages) are encoded once per Python worker and then reused.
    Repeated rows are kept; other columns are left out.
    """
    path = tokenizer or default_tokenizer()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                ids = [x.astype(np.int32) for x in encode_texts(b.column(1), path)]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                yield pa.record_batch([b.column(0), pa.ListArray.from_arrays(ends, np.concatenate(ids))],
                                      names=[id_col, "ids"])

    rows = docs.select(id_col, text_col)
    kind = rows.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(run, f"`{id_col}` {kind}, ids array<int>")


def encoding_digests(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Per document the number of tokens, a digest of the ids and one of the text decoded from them.

    Returns (<id_col>, n_tokens, ids_sha256, decoded_sha256); the first digest is of
    the decimal ids joined by commas. Decoding restores every text exactly.
    """
    path = tokenizer or default_tokenizer()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(path)
        names = [str(i) for i in range(len(coder.widths))]
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        for batch in batches:
            counts, ids_sha, text_sha = [], [], []
            for ids in encode_texts(batch.column(1), path):
                counts.append(len(ids))
                ids_sha.append(digest(",".join([names[i] for i in ids.tolist()])))
                text_sha.append(digest(coder.decode(ids)))
            yield pa.record_batch([batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_sha, pa.string()),
                                   pa.array(text_sha, pa.string())],
                                  names=[id_col, "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = docs.select(id_col, text_col)
    kind = rows.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(run, f"`{id_col}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
