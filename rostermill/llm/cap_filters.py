"""Near-duplicate embeddings found with spherical-cap filters from random product codes.

A filter is a direction; a vector passes the filters it points to most. Similar
vectors pass common filters, so equal filter numbers give the candidates and
cosines are computed for those only. The directions are products: one of 256
random directions for the first half of the (rotated) dimensions, one of 256
for the second half. That makes 65,536 filters, and the best of them for a
vector are found from two lists of 256 scores instead of 65,536.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostermill.llm.shared import saved
from rostermill.operators.graph import connected_components

SIDE = 256
#: Independent codes, and filters that a vector passes in each. Of 2,000 random pairs with cosine 0.93, none shared no filter.
CODES, PASSED = 2, 12


@lru_cache(maxsize=4)
def _code(dims: int, number: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A rotation and the random directions of both halves; the same on every worker."""
    rng = np.random.default_rng([dims, number])
    rotation = np.linalg.qr(rng.normal(size=(dims, dims)))[0]
    halves = []
    for n in (dims - dims // 2, dims // 2):
        directions = rng.normal(size=(SIDE, n))
        halves.append(directions / np.maximum(np.linalg.norm(directions, axis=1, keepdims=True), 1e-12))
    return rotation, *halves


def passed_filters(vectors: np.ndarray, codes: int = CODES, passed: int = PASSED) -> np.ndarray:
    """Numbers of the filters that each row of unit ``vectors`` passes: the ``passed`` directions of each code
    that it exceeds its own threshold in.

    One of the best sums of two scores needs both among the best of their half, so
    only those are paired.
    """
    out = []
    for number in range(codes):
        rotation, one, two = _code(vectors.shape[1], number)
        turned = vectors @ rotation
        scores = turned[:, : one.shape[1]] @ one.T, turned[:, one.shape[1] :] @ two.T
        best = [np.argsort(-s, 1, kind="stable")[:, :passed] for s in scores]
        sums = (np.take_along_axis(scores[0], best[0], 1)[:, :, None]
                + np.take_along_axis(scores[1], best[1], 1)[:, None, :]).reshape(len(vectors), -1)
        top = np.argsort(-sums, 1, kind="stable")[:, :passed]
        first = np.take_along_axis(best[0], top // passed, 1)
        second = np.take_along_axis(best[1], top % passed, 1)
        out.append((number * SIDE + first) * SIDE + second)
    return np.concatenate(out, 1)


def _dot(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(F.col(a), F.col(b), lambda x, y: x.cast("double") * y.cast("double")), F.lit(0.0),
                       lambda s, x: s + x)


def linked_vectors(vectors: DataFrame, threshold: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> tuple[DataFrame, DataFrame]:
    """(groups, links): distinct usable vectors, and the pairs of them with cosine >= ``threshold`` and equal label.

    ``groups`` has (id, label, vector, norm, copies): equal vectors of a label under their smallest
    id, so copies never form pairs. ``links`` has (a, b), each pair once with a < b.
    Vectors that are null, zero or hold null or non-finite components, and rows
    without label or id, are in neither. Vectors of different length never link.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    groups = (rows.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & fine)
              .groupBy("label", "vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
              .withColumn("norm", F.sqrt(_dot("vector", "vector"))).filter("norm > 0"))
    groups = saved(groups.select("id", "label", "vector", "norm", "copies"), "distinct-vectors")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, 1000) for i in range(0, whole.num_rows, 1000)):
                sizes = np.diff(batch.column(2).offsets.to_numpy())
                for size in np.unique(sizes):
                    part = batch.filter(pa.array(sizes == size))
                    x = part.column(2).flatten().to_numpy().astype(np.float64).reshape(-1, size)
                    x /= np.abs(x).max(1, keepdims=True)
                    found = passed_filters(x / np.linalg.norm(x, axis=1, keepdims=True))
                    n = found.shape[1]
                    at = pa.array(np.repeat(np.arange(len(x)), n))
                    yield pa.record_batch([part.column(0).take(at), part.column(1).take(at),
                                           pa.array(np.full(len(at), size, np.int32)),
                                           pa.array(found.ravel().astype(np.int32))],
                                          names=["id", "label", "size", "filter"])

    kinds = [groups.schema[c].dataType.simpleString() for c in ("id", "label")]
    passed = saved(groups.select("id", "label", "vector").mapInArrow(
        run, f"id {kinds[0]}, label {kinds[1]}, size int, filter int"), "passed-filters")
    other = passed.withColumnRenamed("id", "b")
    pairs = passed.withColumnRenamed("id", "a").join(other, ["label", "size", "filter"]).filter("a < b")
    side = lambda x: groups.select(F.col("id").alias(x), F.col("vector").alias(f"v{x}"), F.col("norm").alias(f"n{x}"))
    links = (pairs.select("a", "b").distinct().join(side("a"), "a").join(side("b"), "b")
             .filter(_dot("va", "vb") / (F.col("na") * F.col("nb")) >= threshold).select("a", "b"))
    return groups, saved(links, "vector-links")


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93, id_col: str = "vec_id",
                           vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Links and component of every vector: (<id_col>, n_links, component_id, kept), a row per row.

    ``n_links`` counts the other vectors linked directly, copies included;
    ``component_id`` is the smallest id reachable by links; ``kept`` marks the
    vector with that id. See ``linked_vectors`` for what links; a vector that cannot
    link has no links and is kept.
    """
    groups, links = linked_vectors(vectors, threshold, id_col, vector_col, label_col)
    sizes = groups.select("id", "copies")
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    more = (both.join(sizes.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id"))
            .agg(F.sum("copies").alias("more")))
    components = connected_components(links, "a", "b").withColumnRenamed("node", "id")
    found = groups.join(more, "id", "left").join(components, "id", "left").select(
        F.col("label").alias("_label"), F.col("vector").alias("_vector"),
        (F.col("copies") - 1 + F.coalesce("more", F.lit(0))).alias("_n"), F.coalesce("component", "id").alias("_c"))
    rows = vectors.select(F.col(id_col).alias("_id"), F.col(label_col).alias("_label"), F.col(vector_col).alias("_vector"))
    return rows.join(found, ["_label", "_vector"], "left").select(
        F.col("_id").alias(id_col), F.when(F.col("_id").isNull(), 0).otherwise(F.coalesce("_n", F.lit(0))).cast("long")
        .alias("n_links"), F.when(F.col("_id").isNotNull(), F.coalesce("_c", "_id")).alias("component_id"),
    ).withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))
