"""Approximate nearest neighbours by inner product with multiprobe p-stable hashing.

A table hashes a vector's direction with a few random projections, each cut into
cells of equal width; the cells together name a bucket. A query visits its own
bucket and perturbed ones, in the order of how likely a neighbour lies there. What the
tables find is merged and ranked again by the exact inner product.

The number of projections follows the number of vectors, so buckets keep their
size and a query costs the same at any scale. Vectors of very different norm are
hashed apart, as their inner products with a query differ by more than the angle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rostermill.llm.shared import mix, saved

TABLES = 4
#: Buckets that a query visits in each table.
PROBES = 24
#: Vectors that share a random vector's bucket, about.
BUCKET_ROWS = 256
#: Width of a cell; projections of directions have a standard deviation of 1.
WIDTH = 2.0
#: How often two random directions share a cell of this width.
SHARED = 0.4
#: Cosine of the neighbours that probes are aimed at.
SOUGHT = 0.4
#: A larger bucket is dealt out in blocks of about this many vectors, each visited by its queries.
BLOCK_ROWS = 4096
#: Candidates per query that are ranked exactly, beyond those asked for.
SPARE = 5
#: About so many vectors are told to all tasks. Every query is compared with them first, and what is worse than the best
#: of them cannot be among the nearest, so later finds below that are not passed on.
SAMPLE = 4096
_GRID = np.linspace(-9, 9, 3601)
_NORMAL = np.array([0.5 * (1 + math.erf(x / math.sqrt(2))) for x in _GRID])


@lru_cache(maxsize=64)
def _projections(dims: int, functions: int, table: int) -> tuple[np.ndarray, np.ndarray]:
    """Normally distributed directions, orthogonal where there are enough dimensions, and offsets."""
    rng = np.random.default_rng([dims, functions, table])
    a = rng.normal(size=(dims, functions))
    if functions <= dims:
        a = np.linalg.qr(a)[0] * math.sqrt(dims)
    return a, rng.uniform(0, WIDTH, functions)


def _bucket(cells: np.ndarray, space: int, table: int) -> np.ndarray:
    """One number for the cells of a bucket (last axis), a table and a space of vectors hashed together."""
    number = np.full(cells.shape[:-1], space * 64 + table, np.int64).view(np.uint64)
    for i in range(cells.shape[-1]):
        number = mix(number * np.uint64(31) + cells[..., i].astype(np.int64).view(np.uint64))
    return mix(number).view(np.int64)


def buckets(directions: np.ndarray, functions: int, space: int, tables: int = TABLES) -> np.ndarray:
    """The bucket of every direction in each table."""
    out = []
    for table in range(tables):
        a, offset = _projections(directions.shape[1], functions, table)
        out.append(_bucket(np.floor((directions @ a + offset) / WIDTH), space, table))
    return np.stack(out, 1)


def probed_buckets(directions: np.ndarray, functions: int, space: int, tables: int = TABLES,
                   probes: int = PROBES) -> np.ndarray:
    """The buckets that every query direction visits, in each table by falling chance of success.

    A neighbour's projection is normally distributed around SOUGHT times the
    query's, so the chance of a cell is known and that of a bucket is the product.
    The best products only extend the best products of fewer factors.
    """
    spread, out = math.sqrt(1 - SOUGHT * SOUGHT), []
    for table in range(tables):
        a, offset = _projections(directions.shape[1], functions, table)
        projected = directions @ a
        best, cells = np.zeros((len(directions), 1)), np.zeros((len(directions), 1, 0))
        for i in range(functions):
            y = projected[:, [i]]
            near = np.floor((y + offset[i]) / WIDTH) + np.arange(-2, 3)
            low = (near * WIDTH - offset[i] - SOUGHT * y) / spread
            chance = np.interp(low + WIDTH / spread, _GRID, _NORMAL) - np.interp(low, _GRID, _NORMAL)
            score = (best[:, :, None] + np.log(chance + 1e-12)[:, None, :]).reshape(len(directions), -1)
            top = np.argsort(-score, 1, kind="stable")[:, :probes]
            best = np.take_along_axis(score, top, 1)
            cells = np.concatenate([np.take_along_axis(cells, (top // 5)[:, :, None], 1),
                                    np.take_along_axis(near, top % 5, 1)[:, :, None]], 2)
        out.append(_bucket(cells, space, table))
    return np.concatenate(out, 1)


def _best(query: np.ndarray, found: np.ndarray, score: np.ndarray, most: int) -> tuple[np.ndarray, ...]:
    """The ``most`` best different finds of every query."""
    order = np.lexsort((-score, found, query))
    query, found, score = query[order], found[order], score[order]
    new = np.ones(len(query), bool)
    new[1:] = (query[1:] != query[:-1]) | (found[1:] != found[:-1])
    query, found, score = query[new], found[new], score[new]
    order = np.lexsort((found, -score, query))
    query, found, score = query[order], found[order], score[order]
    kept = np.arange(len(query)) - np.searchsorted(query, query) < most
    return query[kept], found[kept], score[kept]


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector, norm) of the rows that can take part, vectors in double precision."""
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    largest = F.array_max(F.transform("vector", F.abs))
    scaled = F.aggregate("vector", F.lit(0.0), lambda s, x: s + (x / F.col("_most")) * (x / F.col("_most")))
    return (rows.filter(F.col("id").isNotNull() & (F.size("vector") > 0) & fine).withColumn("_most", largest)
            .filter("_most > 0").withColumn("norm", F.col("_most") * F.sqrt(scaled)).drop("_most"))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product that are found for each row of ``queries``.

    Returns (query_id, rank, <id_col>, score), ranks from 1, ties to the smaller id; fewer rows
    if there are fewer candidates. A query never finds rows with its own id. Vectors that are null, empty, zero or
    hold null or non-finite components, and rows without id, take no part on either
    side; only vectors of equal length meet. Repeated rows count once. Equal vectors are searched once,
    and only the ids that can be among the k nearest are kept with them.
    """
    rows = _usable(vectors, id_col, vector_col).withColumn("space", F.struct(
        F.size("vector").alias("dims"), F.round(2 * F.log2("norm")).cast("int").alias("band")))
    by_vector = Window.partitionBy("vector").orderBy("id")
    groups = saved(rows.dropDuplicates(["id", "vector"]).withColumn("_n", F.row_number().over(by_vector))
                   .filter(F.col("_n") <= k + 1).groupBy("vector", "norm", "space")
                   .agg(F.sort_array(F.collect_list("id")).alias("ids"))
                   .withColumn("key", F.monotonically_increasing_id()), "distinct-vectors")
    # one row per vector length and half octave of norms
    counted = groups.groupBy("space").count().orderBy("space").collect()
    spaces = [(r.space.dims, r.space.band, max(0, math.ceil(math.log(r["count"] / BUCKET_ROWS) / -math.log(SHARED))))
              for r in counted]
    total = sum(r["count"] for r in counted)
    sample = groups.filter(F.pmod(F.xxhash64("key"), F.lit(max(total, 1))) < SAMPLE).select("key", "vector", "norm").toArrow()
    sizes = sample.column(1).combine_chunks().value_lengths().to_numpy() if sample.num_rows else np.zeros(0, int)
    shared = vectors.sparkSession.sparkContext.broadcast({int(n): (
        sample.column(0).to_numpy()[sizes == n], sample.column(2).to_numpy()[sizes == n],
        np.array(sample.column(1).filter(pa.array(sizes == n)).to_pylist()) / sample.column(2).to_numpy()[sizes == n, None])
        for n in np.unique(sizes)})
    most = k + 1 + SPARE
    asked = saved(_usable(queries, id_col, vector_col).dropDuplicates(["id", "vector"]).withColumn(
        "key", F.monotonically_increasing_id()), "queries")

    def in_sample(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(key, score) of the best vectors of the sample for each direction, the worst of them first."""
        keys, norms, known = shared.value.get(x.shape[1], (np.zeros(0, np.int64), np.zeros(0), np.zeros((0, x.shape[1]))))
        score = x @ known.T * norms
        best = np.argsort(score, 1)[:, -most:]
        return keys[best], np.take_along_axis(score, best, 1)

    def first_finds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 500) for b in batches for i in range(0, b.num_rows, 500)):
            sizes = np.diff(batch.column(1).offsets.to_numpy())
            for dims in np.unique(sizes):
                own = batch.filter(pa.array(sizes == dims))
                found, score = in_sample(own.column(1).flatten().to_numpy().reshape(-1, dims) / own.column(2).to_numpy()[:, None])
                yield pa.record_batch([own.column(0).take(pa.array(np.repeat(np.arange(len(found)), found.shape[1]))),
                                       pa.array(found.ravel()), pa.array(score.ravel())], names=["query", "key", "score"])

    def hashed(query: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in (b.slice(i, 1000) for b in batches for i in range(0, b.num_rows, 1000)):
                sizes = np.diff(batch.column(1).offsets.to_numpy())
                norms = batch.column(2).to_numpy()
                bands = None if query else batch.column(3).to_numpy()
                for number, (dims, band, functions) in enumerate(spaces):
                    own = np.flatnonzero((sizes == dims) & (query | (bands == band)))
                    if not len(own):
                        continue
                    x = batch.column(1).take(pa.array(own)).flatten().to_numpy().reshape(-1, dims) / norms[own, None]
                    found = probed_buckets(x, functions, number) if query else buckets(x, functions, number)
                    at, half = np.repeat(np.arange(len(own)), found.shape[1]), x.astype(np.float16)
                    least = np.full(len(own), -np.inf)
                    if query and (score := in_sample(x)[1]).shape[1] == most:
                        least = score[:, 0]
                    yield pa.record_batch(
                        [pa.array(found.ravel()), batch.column(0).take(pa.array(own[at])), pa.array(norms[own[at]]),
                         pa.array([v.tobytes() for v in half], pa.binary()).take(pa.array(at)), pa.array(least[at])],
                        names=["bucket", "key", "norm", "direction", "least"])
        return run

    kinds = "bucket long, key long, norm double, direction binary, least double"
    listed = groups.select("key", "vector", "norm", "space.band").mapInArrow(hashed(False), kinds)
    probes = asked.select("key", "vector", "norm").mapInArrow(hashed(True), kinds)
    large = saved(listed.groupBy("bucket").count().filter(F.col("count") > BLOCK_ROWS)
                  .select("bucket", F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("blocks")), "large-buckets")
    blocks = F.coalesce("blocks", F.lit(1))
    listed = listed.join(large, "bucket", "left").withColumn("block", F.pmod(F.xxhash64("key"), blocks).cast("int"))
    probes = probes.join(large, "bucket", "left").withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1)))
    columns = ["bucket", "block", "query", "key", "norm", "direction", "least"]
    met = (listed.withColumn("query", F.lit(False)).select(columns).unionByName(probes.withColumn("query", F.lit(True)).select(columns))
           .repartition("bucket", "block").sortWithinPartitions("bucket", "block", "query"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A block's vectors come first and are held, then its queries pass by."""
        last, held, finds, waiting = None, [], [], 0
        told = lambda x: pa.record_batch([pa.array(c) for c in x], names=["query", "key", "score"])
        for batch in batches:
            bucket, block, query = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            key, norm, least = (batch.column(i).to_numpy() for i in (3, 4, 6))
            new = np.ones(batch.num_rows, bool)
            new[1:] = (bucket[1:] != bucket[:-1]) | (block[1:] != block[:-1]) | (query[1:] != query[:-1])
            begins = np.flatnonzero(new)
            for a, b in zip(begins, [*begins[1:], batch.num_rows]):
                part = np.frombuffer(b"".join(batch.column(5).slice(a, b - a).to_pylist()), np.float16).reshape(
                    b - a, -1).astype(np.float32)
                if last != (bucket[a], block[a]):
                    last, held = (bucket[a], block[a]), []
                if not query[a]:
                    held.append((key[a:b], norm[a:b], part))
                elif held:
                    if len(held) > 1:
                        held = [tuple(np.concatenate(x) for x in zip(*held))]
                    keys, norms, known = held[0]
                    for i in range(0, b - a, 500):
                        score = part[i : i + 500] @ known.T * norms
                        best = np.argpartition(-score, min(most, len(keys)) - 1, 1)[:, :most]
                        score = np.take_along_axis(score, best, 1)
                        row, place = np.nonzero(score >= least[a + i : a + i + len(score), None])
                        finds.append((key[a + i + row], keys[best[row, place]], score[row, place].astype(np.float64)))
                        waiting += len(row)
                if waiting > 1 << 20:
                    finds = [_best(*(np.concatenate(x) for x in zip(*finds)), most)]
                    waiting = len(finds[0][0])
                    if waiting > 1 << 19:
                        yield told(finds[0])
                        finds, waiting = [], 0
        if finds:
            yield told(_best(*(np.concatenate(x) for x in zip(*finds)), most))

    triple = "query long, key long, score double"
    first = asked.select("key", "vector", "norm").mapInArrow(first_finds, triple)
    pairs = first.unionByName(met.mapInArrow(compare, triple)).groupBy("query", "key").agg(F.max("score").alias("score"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "key")
    pairs = pairs.withColumn("_n", F.row_number().over(best)).filter(F.col("_n") <= most).select("query", "key")
    exact = F.aggregate(F.zip_with("_asked", "vector", lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    found = (pairs.join(asked.select(F.col("key").alias("query"), F.col("id").alias("query_id"), F.col("vector").alias("_asked")), "query")
             .join(groups.select("key", "vector", "ids"), "key")
             .select("query", "query_id", exact.alias("score"), F.explode("ids").alias(id_col)).filter(F.col(id_col) != F.col("query_id")))
    order = Window.partitionBy("query").orderBy(F.desc("score"), id_col)
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", id_col, "score")
