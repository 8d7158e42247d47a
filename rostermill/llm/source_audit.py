"""How the sources of a language differ in their words.

Each task folds whole documents into stripes: a term with the number of its documents and its
count by source. Stripes that outgrow a task's share of memory go on to the shuffle early. Those of
one term are then merged, and each merged stripe directly gives what its
term adds to the divergence of every pair of sources.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rostermill.llm.shared import blocks, saved, utf8

#: A term is kept for a language if so many of its documents hold it.
MIN_DOCS = 30
#: Share added to each count, and the number that shares are given in.
ADDED, WHOLE = 5, 1_000_000_000
TOP_TERMS = 50
#: Counts that a task holds before it hands its stripes on.
HELD = 1 << 20
#: Numbers in the tables that a task computes shares in.
CELLS = 1 << 21
#: A-Z as a-z, other bytes that belong to no term as 0.
_TERM = np.zeros(256, np.uint8)
_TERM[128:] = np.arange(128, 256)
_TERM[97:123] = _TERM[65:91] = np.arange(97, 123)
_STRIPE = pa.struct([("source", pa.string()), ("n", pa.int64())])


def terms_of(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """(text number, term) of every run of ASCII letters and non-ASCII characters, A-Z lower-cased."""
    data, offsets, _ = utf8(texts)
    data = _TERM[data]
    solid = data > 0
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    begins = offsets[:-1][np.diff(offsets) > 0]
    first[begins] = solid[begins]
    start = np.flatnonzero(first)
    ends = np.append((np.cumsum(solid) - solid)[start], solid.sum()).astype(np.int64)
    terms = pa.Array.from_buffers(pa.large_string(), len(start), [None, pa.py_buffer(ends), pa.py_buffer(data[solid])])
    return np.searchsorted(offsets, start, "right") - 1, terms


def _counted(key: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """The different keys in order, and the sums of ``values`` for each."""
    if not len(key):
        return key, *values
    order = np.argsort(key, kind="stable")
    key = key[order]
    begin = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    return key[begin], *(np.add.reduceat(v[order], begin) for v in values)


def _stripes(lang: pa.Array, term: pa.Array, docs: np.ndarray, row: np.ndarray, source: pa.Array, n: np.ndarray) -> pa.RecordBatch:
    """Rows (lang, term, docs, counts), ``row`` telling the ordered row that each source count belongs to."""
    ends = np.searchsorted(row, np.arange(len(docs) + 1)).astype(np.int32)
    counts = pa.StructArray.from_arrays([source.cast(pa.string()), pa.array(n)], fields=list(_STRIPE))
    return pa.record_batch([lang.cast(pa.string()), term.cast(pa.string()), pa.array(docs), pa.ListArray.from_arrays(pa.array(ends), counts)],
                           names=["lang", "term", "docs", "counts"])


class Fold:
    """A task's stripes, kept as counts by (term, language, source)."""

    def __init__(self):
        self.numbers: dict[str, int] = {}
        self.groups: dict[tuple[str, str], int] = {}
        self.langs: dict[str, int] = {}
        self.terms: list[pa.Array] = []
        self.docs, self.counts = [], []

    def add(self, batch: pa.RecordBatch) -> None:
        """Count the terms of a block of documents (lang, source, text)."""
        text, terms = terms_of(batch.column(2))
        terms = terms.dictionary_encode()
        known = terms.dictionary.to_pylist()
        number = np.array([self.numbers.setdefault(t, len(self.numbers)) for t in known], np.int64)
        pairs = list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
        group = np.array([self.groups.setdefault(p, len(self.groups)) for p in pairs], np.int64)
        lang = np.array([self.langs.setdefault(p[0], len(self.langs)) for p in pairs], np.int64)
        term = number[terms.indices.to_numpy()]
        once = np.unique(text.astype(np.int64) << 32 | term)
        self.docs.append(_counted((once & 0xFFFFFFFF) << 31 | lang[once >> 32], np.ones(len(once), np.int64)))
        self.counts.append(_counted(term << 31 | group[text], np.ones(len(term), np.int64)))
        if sum(len(k) for k, _ in self.counts) > HELD:
            self.docs, self.counts = ([_counted(*(np.concatenate(x) for x in zip(*held)))] for held in (self.docs, self.counts))

    def full(self) -> bool:
        return bool(self.counts) and len(self.counts[0][0]) > HELD // 2

    def emit(self) -> Iterator[pa.RecordBatch]:
        if not self.counts:
            return
        names, groups, langs = pa.array(list(self.numbers), pa.string()), list(self.groups), list(self.langs)
        key, docs = _counted(*(np.concatenate(x) for x in zip(*self.docs)))
        pair, n = _counted(*(np.concatenate(x) for x in zip(*self.counts)))
        own = np.array([self.langs[x] for x, _ in groups], np.int64)
        low = (1 << 31) - 1
        of_row = (pair & ~low) | own[pair & low]
        order = np.argsort(of_row, kind="stable")
        row = np.searchsorted(key, of_row[order])
        source = pa.array([x for _, x in groups], pa.string()).take(pa.array((pair & low)[order]))
        yield _stripes(pa.array(langs, pa.string()).take(pa.array(key & low)), names.take(pa.array(key >> 31)), docs, row, source, n[order])
        self.__init__()


def _merged(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Stripes in the order of their keys, those with equal keys added up."""
    lang, term = batch.column(0), batch.column(1)
    new = np.ones(batch.num_rows, bool)
    a, b = (x.dictionary_encode().indices.to_numpy() for x in (lang, term))
    new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    begin = np.flatnonzero(new)
    row = np.repeat(np.cumsum(new) - 1, batch.column(3).value_lengths().to_numpy())
    flat = batch.column(3).flatten()
    source = flat.field(0).dictionary_encode()
    width = len(source.dictionary) + 1
    key, n = _counted(row * width + source.indices.to_numpy(), flat.field(1).to_numpy())
    first = pa.array(begin)
    return _stripes(lang.take(first), term.take(first), np.add.reduceat(batch.column(2).to_numpy(), begin), key // width,
                    source.dictionary.take(pa.array(key % width)), n)


def term_stripes(docs: DataFrame) -> DataFrame:
    """(lang, term, docs, counts) of every term in (lang, source, text): its documents and its count by source."""
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Fold()
        for batch in (b for whole in batches for b in blocks(whole, "text")):
            held.add(batch)
            if held.full():
                yield from held.emit()
        yield from held.emit()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None  # the last key may go on in the next batch
        for batch in batches:
            if batch.num_rows:
                if rest is not None:
                    both = pa.concat_tables([pa.table(rest), pa.table(batch).cast(rest.schema)])
                    batch = both.combine_chunks().to_batches()[0]
                done = _merged(batch)
                yield done.slice(0, done.num_rows - 1)
                rest = done.slice(done.num_rows - 1)
        if rest is not None:
            yield rest

    kinds = "lang string, term string, docs long, counts array<struct<source:string,n:long>>"
    return docs.mapInArrow(fold, kinds).repartition("lang", "term").sortWithinPartitions("lang", "term").mapInArrow(merge, kinds)


def shares(counts: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    """1 + floor(WHOLE * (count + ADDED) / (total + ADDED * terms)), by long division so that no product overflows."""
    below = total + ADDED * terms
    out, rest = np.divmod(counts + ADDED, below)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, below)
        out = out * 1000 + digits
    return out + 1


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top: int = TOP_TERMS, text_col: str = "text",
                      lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Divergence of every source from each other one of its language, and the terms that mark it.

    Terms in at least ``min_docs`` documents of a language count there; a source's share of a term is smoothed and given in
    billionths. Returns (lang, source, part, item, value, rank). Part ``pair``: ``item`` is another source of the language and
    ``value`` the sum of the differences of their shares. Part ``term``: ``item`` is a term that the
    source has more of than its language, ``value`` by how much; the ``top`` largest are given.
    Null text, language and source count as empty text; repeated rows count each. A
    source without kept terms has the same small share of each.

    The totals by language and source are told to all tasks: the result holds a row for each pair of them.
    """
    rows = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(a) for c, a in
                         ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    kept = saved(term_stripes(rows).filter(F.col("docs") >= min_docs), "term-stripes")
    groups = rows.select("lang", "source").distinct().withColumn("n", F.lit(0)).unionByName(
        kept.select("lang", F.explode("counts").alias("c")).select("lang", "c.source", "c.n"))
    groups = saved(groups.groupBy("lang", "source").agg(F.sum("n").alias("n")), "source-totals")
    terms = {r.lang: r["count"] for r in kept.groupBy("lang").count().collect()}
    totals: dict[str, tuple[list[str], list[int]]] = {}
    for r in groups.orderBy("lang", "source").toLocalIterator():
        names, sizes = totals.setdefault(r.lang, ([], []))
        names.append(r.source)
        sizes.append(r.n)
    shared = docs.sparkSession.sparkContext.broadcast({x: (pa.array(s), np.array(n, np.int64), terms.get(x, 0)) for x, (s, n) in totals.items()})

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def told(lang: str, part: str, source: pa.Array, item: pa.Array, value: np.ndarray) -> pa.RecordBatch:
            same = lambda x: pa.array([x]).take(pa.array(np.zeros(len(value), np.int64)))
            return pa.record_batch([same(lang), source, same(part), item, pa.array(value)], names=["lang", "source", "part", "item", "value"])

        for whole in batches:
            langs = np.array(whole.column(0).to_pylist(), object)
            for lang in sorted(set(langs)):
                names, sizes, known = shared.value[lang]
                own = whole.filter(pa.array(langs == lang))
                step = max(1, CELLS // len(names))
                for batch in (own.slice(i, step) for i in range(0, own.num_rows, step)):
                    flat = batch.column(3).flatten()
                    row = np.repeat(np.arange(batch.num_rows), batch.column(3).value_lengths().to_numpy())
                    place = pc.index_in(flat.field(0), names).to_numpy()
                    count = np.zeros((batch.num_rows, len(names)), np.int64)
                    count[row, place] = flat.field(1).to_numpy()
                    p = shares(count, sizes, known)
                    q = shares(count.sum(1), sizes.sum(), known)
                    more = np.nonzero((count > 0) & (p > q[:, None]))
                    yield told(lang, "term", names.take(pa.array(more[1])), batch.column(1).take(pa.array(more[0])), p[more] - q[more[0]])
                    for i in range(len(names)):
                        yield told(lang, "pair", names.take(pa.array(np.full(len(names), i))), names, np.abs(p - p[:, [i]]).sum(0))

    found = kept.mapInArrow(emit, "lang string, source string, part string, item string, value long")
    other = groups.select("lang", F.col("source").alias("item"))
    none = groups.join(other, "lang").select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value"))
    pairs = (found.filter("part = 'pair'").unionByName(none).filter("source != item")
             .groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value")))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    marks = found.filter("part = 'term'").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(marks)
