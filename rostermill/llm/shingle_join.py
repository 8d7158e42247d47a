"""Near-duplicate documents: an exact similarity join on sets of word shingles.

Small and large sets are joined differently, with the boundary chosen by cost.

* Two similar small sets share a subset of a fixed size, so small sets list
  all such subsets, and equal subsets are links without further check.
* Large sets are looked up in inverted lists. Only the rarest shingles of a
  set are listed: so many that a similar set must hold one of them.
  Candidates from the lists are verified on the whole texts.

Only connected components are wanted, so a list never yields all its pairs.
First a document is compared with one partner, the smallest document of most of
its lists; that links groups of near copies as stars. Then
candidates are taken only across the components found so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostermill.llm.shared import blocks, mix, runs_hash, saved, utf8, words_of
from rostermill.operators.graph import connected_components

SHINGLE = 5
#: Similarity in percent that links two documents.
PERCENT = 80
#: Sets beyond this size never count as small.
LARGEST_SMALL = 16
#: Verifying one candidate costs about as much as so many listed rows.
CHECK_COST = 40
#: A shingle listed by so many sets is frequent. The most frequent ones, up to a bound (16 MB), are told to
#: all tasks; they only order the shingles of a set, so a missing one costs time and never a link.
FREQUENT_SETS, FREQUENT = 64, 1 << 20
#: Least bits of the sketch that rules out most false candidates before texts are fetched. Larger sets have
#: a bit per shingle or more, as otherwise every bit would be a toss-up.
SKETCH_BITS = 1024
_UPPER = np.arange(256, dtype=np.uint8)
_UPPER[65:91] += 32


def _order(text: np.ndarray, shingle: np.ndarray, texts: int) -> np.ndarray:
    """Positions sorted by text, then shingle. Numbers below 65,536 are sorted by digits, in linear time."""
    by_shingle = np.argsort(shingle)
    kind = np.uint16 if texts <= 1 << 16 else np.int64
    return by_shingle[np.argsort(text[by_shingle].astype(kind), kind="stable")]


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text, shingle): the distinct 5-word shingles of every text as 64-bit hashes, sorted by text and hash.

    A-Z count as a-z. A text of fewer words has one shingle, the whole
    sequence; a text without words has none.
    """
    data, offsets, _ = utf8(texts)
    words = words_of(_UPPER[data], offsets)
    full = runs_hash(words.hash, SHINGLE)
    text = words.text[: len(full)]
    full_ok = text == words.text[SHINGLE - 1 :] if len(full) else np.zeros(0, bool)
    text, shingle = text[full_ok], full[full_ok]
    n = np.bincount(words.text, minlength=len(texts))
    begin = np.cumsum(n) - n
    for size in range(1, SHINGLE):
        short = np.flatnonzero(n == size)
        if len(short):
            own = np.full(len(short), size, np.uint64)
            for i in range(size):
                own = mix(own * np.uint64(31) + words.hash[begin[short] + i])
            text, shingle = np.concatenate([text, short]), np.concatenate([shingle, own])
    order = _order(text, shingle, len(texts))
    text, shingle = text[order], shingle[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (shingle[1:] != shingle[:-1])
    return text[new], shingle[new]


def overlap(n: int, m: int, percent: int = PERCENT) -> int:
    """Common shingles that sets of ``n`` and ``m`` need at least."""
    return -(-percent * (n + m) // (100 + percent))


def partners(n: int, largest: int, percent: int = PERCENT) -> range:
    """Sizes up to ``largest`` that a set of ``n`` can be similar to."""
    return range(-(-percent * n // 100), min(100 * n // percent, largest) + 1)


def listed(n: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """How many of its rarest shingles a set of ``n`` lists: any similar set holds one of them."""
    return n + (-percent * n // 100) + 1


def choose_boundary(sizes: dict[int, tuple[int, int]], percent: int = PERCENT) -> int:
    """Largest size treated as small, at which the join costs least.

    ``sizes`` has, for each small size, the number of sets and how many of their
    shingles stood in another set nearby. Small sets cost their subsets; others
    cost their listed shingles and the checks that those will cause. Sets near
    the boundary cost both.
    """
    def cost(limit: int) -> float:
        total = 0.0
        for n, (sets, shared) in sizes.items():
            if n <= limit:
                total += sets * sum(math.comb(n, overlap(n, m, percent)) for m in partners(n, limit, percent))
            if 100 * n // percent > limit:
                rows = int(listed(np.int64(n), percent))
                total += sets * rows * (1 + CHECK_COST * shared / max(sets * n, 1))
        return total

    return min(range(LARGEST_SMALL + 1), key=lambda x: (cost(x), x))


def _statistics(docs: DataFrame, percent: int) -> tuple[np.ndarray, np.ndarray, int]:
    """(frequent shingles, their ranks, boundary) from one pass over all texts.

    Sets list their smallest hashes here, a fifth more than the join needs, and the
    shingles that many sets list are the frequent ones; so are those that repeat within blocks
    of documents, whatever their hash. Tasks add up a block before the shuffle.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in blocks(whole, "text"):
                text, shingle = shingle_sets(batch.column(1))
                n = np.bincount(text, minlength=batch.num_rows)
                _, own = np.unique(_set_hash(text, shingle, batch.num_rows)[0], return_index=True)
                first = np.zeros(batch.num_rows, bool)
                first[own] = n[own] > 0
                text, shingle = text[first[text]], shingle[first[text]]
                known, at, count = np.unique(shingle, return_inverse=True, return_counts=True)
                shared = np.bincount(text, count[at] > 1, batch.num_rows)
                begin = np.searchsorted(text, text)
                told = count > 1
                told[at[np.arange(len(text)) - begin < 1.2 * listed(n[text], percent)]] = True
                sizes = np.arange(1, LARGEST_SMALL + 1)
                own = n * first
                small = np.concatenate([np.bincount(own, minlength=LARGEST_SMALL + 1)[sizes],
                                        np.bincount(own, shared, LARGEST_SMALL + 1)[sizes].astype(np.int64)])
                keys = np.concatenate([sizes, -sizes, known[told].view(np.int64)])
                yield pa.record_batch([pa.array(np.arange(len(keys)) < len(small)), pa.array(keys),
                                       pa.array(np.concatenate([small, count[told]]))], names=["size", "key", "n"])

    seen = docs.mapInArrow(run, "size boolean, key long, n long").groupBy("size", "key").agg(F.sum("n").alias("n"))
    rows = seen.filter(F.col("size") | (F.col("n") >= FREQUENT_SETS)).orderBy(F.desc("size"), F.desc("n"), "key").limit(
        FREQUENT).toArrow()
    size, key, n = (rows.column(i).to_numpy() for i in range(3))
    counts = dict(zip(key[size].tolist(), n[size].tolist()))
    sizes = {k: (sets, counts[-k]) for k, sets in counts.items() if k > 0}
    frequent = key[~size].view(np.uint64)  # most frequent first
    order = np.argsort(frequent)
    return frequent[order], len(frequent) - order, choose_boundary(sizes, percent)


def _set_hash(text: np.ndarray, shingle: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit hashes of the whole set of every text."""
    out = []
    for salt in (1, 2):
        sums = np.concatenate([[0], np.cumsum(mix(shingle * np.uint64(2 * salt + 1)))]).astype(np.uint64)
        ends = np.searchsorted(text, np.arange(texts + 1))
        out.append(mix(sums[ends[1:]] - sums[ends[:-1]] + np.uint64(salt)))
    return out[0], out[1]


def _sets(docs: DataFrame, frequent: np.ndarray, rank: np.ndarray, small: int, percent: int) -> DataFrame:
    """(id, n, one, two, sketch, rare, subsets): size, hashes and sketch of every set, and what it lists.

    A bit of the sketch tells whether the set has an odd number of shingles that hash to it. Sketches
    have a power of two of bits, so a long one folds to a shorter one by exclusive or.
    A subset's number is odd if it links sets of two sizes, even if it links sets of one.
    """
    shared = docs.sparkSession.sparkContext.broadcast((frequent, rank))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, ranks = shared.value
        for whole in batches:
            for batch in blocks(whole, "text"):
                text, shingle = shingle_sets(batch.column(1))
                n = np.bincount(text, minlength=batch.num_rows)
                one, two = _set_hash(text, shingle, batch.num_rows)
                begin = np.cumsum(n) - n
                width = SKETCH_BITS << np.ceil(np.log2(np.maximum(n / SKETCH_BITS, 1))).astype(np.int64)
                ends = np.concatenate([[0], np.cumsum(width)])
                bits = np.bincount(ends[text] + (shingle >> np.uint64(20)).astype(np.int64) % width[text],
                                   minlength=ends[-1]) & 1
                parts = pa.array((ends // 64).astype(np.int32))
                sketch = np.packbits(bits.astype(bool)).view(np.int64)
                subsets = [[] for _ in n]
                for i in np.flatnonzero((n > 0) & (n <= small)):
                    own = shingle[begin[i] : begin[i] + n[i]]
                    for m in partners(n[i], small, percent):
                        need, pair = overlap(int(n[i]), m, percent), sorted((int(n[i]), m))
                        picked = own[np.array(list(combinations(range(n[i]), need)))]
                        h = np.full(len(picked), pair[0] * 1000 + pair[1], np.uint64)
                        for c in picked.T:
                            h = mix(h * np.uint64(31) + c)
                        h = (h & ~np.uint64(1)) | np.uint64(m != n[i])
                        subsets[i] += h.view(np.int64).tolist()
                common = np.zeros(len(shingle), np.int64)
                if len(known):
                    at = np.minimum(np.searchsorted(known, shingle), len(known) - 1)
                    common = np.where(known[at] == shingle, ranks[at], 0)
                # already sorted by text and shingle, so mostly in place
                order = np.argsort(text * (len(known) + 1) + common, kind="stable")
                place = np.arange(len(text)) - begin[text]
                lists = np.where(100 * n // percent > small, listed(n, percent), 0)
                lists[n == 0] = 0
                rare = shingle[order][place < lists[text]]
                ends = np.concatenate([[0], np.cumsum(lists)]).astype(np.int32)
                yield pa.record_batch([
                    batch.column(0), pa.array(n.astype(np.int32)), pa.array(one.view(np.int64)), pa.array(two.view(np.int64)),
                    pa.ListArray.from_arrays(parts, pa.array(sketch)),
                    pa.ListArray.from_arrays(ends, pa.array(rare.view(np.int64))),
                    pa.array(subsets, pa.list_(pa.int64()))], names=["id", "n", "one", "two", "sketch", "rare", "subsets"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, n int, one long, two long, sketch array<long>, rare array<long>, subsets array<long>")


def _repeated_sets(ids: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """As ``shingle_sets``, with the work done once for rows with the same id."""
    _, first, row = np.unique(ids.to_numpy(zero_copy_only=False), return_index=True, return_inverse=True)
    text, shingle = shingle_sets(texts.take(pa.array(first)))
    ends = np.searchsorted(text, np.arange(len(first) + 1))
    size = np.diff(ends)[row]
    place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    return np.repeat(np.arange(len(row)), size), shingle[np.repeat(ends[row], size) + place]


def _folded(sketch: str, other: str) -> str:
    """SQL for ``sketch`` folded to the length of ``other`` if that is shorter."""
    return (f"if(size({sketch}) <= size({other}), {sketch}, transform(sequence(0, size({other}) - 1), i -> aggregate("
            f"sequence(i, size({sketch}) - 1, size({other})), 0L, (x, j) -> x ^ {sketch}[j])))")


def _verified(pairs: DataFrame, sets: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose whole texts are similar enough.

    Sketches come first: every bit in which two differ stands for a shingle in
    only one of the sets, so too many of them rule a pair out for certain. Only texts of
    the remaining documents are fetched; Spark broadcasts their ids if that table is
    small and shuffles otherwise.
    """
    sketch = lambda x: sets.select(F.col("id").alias(x), F.col("n").alias(f"n{x}"), F.col("sketch").alias(f"s{x}"))
    differ = F.expr(f"aggregate(zip_with({_folded('sa', 'sb')}, {_folded('sb', 'sa')}, (x, y) -> bit_count(x ^ y)), 0, "
                    "(n, x) -> n + x)")
    need = F.ceil(F.expr(f"{percent} * (na + nb) / {100 + percent}"))
    pairs = saved(pairs.select("a", "b").join(sketch("a"), "a").join(sketch("b"), "b")
                  .filter(differ <= F.col("na") + F.col("nb") - 2 * need).select("a", "b"), "candidate-pairs")
    ids = saved(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct(), "candidate-ids")
    texts = saved(docs.join(ids, "id", "left_semi"), "candidate-texts")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, 500) for i in range(0, whole.num_rows, 500)):
                sides = [_repeated_sets(batch.column(i), batch.column(i + 2)) for i in (0, 1)]
                n, m = (np.bincount(t, minlength=batch.num_rows) for t, _ in sides)
                text, shingle = (np.concatenate(x) for x in zip(*sides))
                order = _order(text, shingle, batch.num_rows)
                text, shingle = text[order], shingle[order]
                again = (text[1:] == text[:-1]) & (shingle[1:] == shingle[:-1])
                both = np.bincount(text[1:][again], minlength=batch.num_rows)
                alike = (both > 0) & (100 * both >= percent * (n + m - both))
                yield pa.record_batch(batch.columns[:2], names=["a", "b"]).filter(pa.array(alike))

    side = lambda x: texts.select(F.col("id").alias(x), F.col("text").alias(f"text_{x}"))
    kind = docs.schema["id"].dataType.simpleString()
    return saved(pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b").mapInArrow(
        run, f"a {kind}, b {kind}"), "verified-pairs")


def near_duplicate_documents(docs: DataFrame, percent: int = PERCENT, id_col: str = "doc_id", text_col: str = "text"
                             ) -> DataFrame:
    """Component of every document under links of at least ``percent`` Jaccard similarity of 5-word shingles.

    Returns (<id_col>, n_shingles, component_id): a row per document, ``component_id`` being the
    smallest id reachable by links, itself included. Links are found exactly. Documents with null or empty
    text have no shingles and link with nothing. Equal texts are joined once and share their
    component. Ids must be unique and not null; other columns are left out.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    frequent, rank, small = _statistics(docs, percent)
    sets = saved(_sets(docs, frequent, rank, small, percent), "shingle-sets")
    first = saved(sets.filter("n > 0").groupBy("one", "two").agg(F.min("id").alias("first")), "distinct-sets")
    own = sets.join(first.select(F.col("first").alias("id")), "id", "left_semi")

    subsets = own.select("id", "n", F.explode("subsets").alias("subset"))
    heads = (subsets.groupBy("subset").agg(F.min("id").alias("b"), F.min("n").alias("least"), F.max("n").alias("most"))
             .filter("subset % 2 = 0 or least < most").select("subset", "b"))
    light = saved(subsets.join(heads, "subset").filter("id != b").select(F.col("id").alias("a"), "b").distinct(),
                  "subset-links")

    rows = own.select("id", "n", F.posexplode("rare").alias("place", "shingle"))
    lists = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("k")).filter("k > 1").select("shingle")
    heavy = saved(rows.join(lists, "shingle", "left_semi"), "inverted-lists")
    heads = heavy.groupBy("shingle").agg(F.min(F.struct("id", "n", "place")).alias("head"))

    def able(n: str, place: str, m: str, other: str) -> str:
        """Sizes allow similarity, and so does this being the first common shingle; not both sets are small."""
        need = f"ceil({percent} * ({n} + {m}) / {100 + percent})"
        return (f"least({n}, {m}) * 100 >= greatest({n}, {m}) * {percent} and greatest({n}, {m}) > {small} "
                f"and least({n} - {place}, {m} - {other}) >= {need}")

    stars = (heavy.join(heads, "shingle").filter("id != head.id")
             .groupBy(F.col("id").alias("a"), F.col("head.id").alias("b"), "n")
             .agg(F.count(F.lit(1)).alias("k"), F.max(F.expr(able("n", "place", "head.n", "head.place"))).alias("able"))
             .filter(f"able and 200 * k >= {100 - percent} * n").groupBy("a")
             .agg(F.max_by("b", F.struct("k", "b")).alias("b")))
    links = light.unionByName(_verified(stars, sets, docs, percent))
    found = saved(connected_components(links, "a", "b"), "first-components")

    member = heavy.join(found.withColumnRenamed("node", "id"), "id", "left").withColumn(
        "component", F.coalesce("component", "id"))
    main = member.groupBy("shingle", "component").count().groupBy("shingle").agg(
        F.max_by("component", F.struct("count", "component")).alias("main"), F.count(F.lit(1)).alias("k"))
    mixed = saved(member.join(main.filter("k > 1").drop("k"), "shingle"), "mixed-lists")
    minor = mixed.filter("component != main").select("shingle", *[F.col(c).alias(f"{c}2") for c in
                                                                 ("id", "n", "place", "component")])
    across = (mixed.join(minor, "shingle").filter("component != component2 and (component = main or id < id2)")
              .filter(able("n", "place", "n2", "place2"))
              .select(F.least("id", "id2").alias("a"), F.greatest("id", "id2").alias("b")).distinct())
    more = _verified(across, sets, docs, percent)
    joined = found.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more)
    components = connected_components(joined, "a", "b").withColumnRenamed("node", "first")

    return (sets.select("id", "n", "one", "two").join(first, ["one", "two"], "left").join(components, "first", "left")
            .select(F.col("id").alias(id_col), F.col("n").cast("long").alias("n_shingles"),
                    F.coalesce("component", "first", "id").alias("component_id")))
