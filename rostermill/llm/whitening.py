"""Whitening of embeddings from exact integer cross-products.

Components are scaled to integers. The scatter of all dimensions is then counted
bit by bit: a dimension's values, shifted to start at zero, are split into bit planes that are packed
across rows into machine words, and the cross-product of two dimensions is the sum
over their planes of the common bits, weighted by the planes' powers of two. Sums
are centred as integers, so nothing is rounded before the eigenvectors are computed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 256
COMPONENTS = 4
#: Rows whose bit planes are packed together.
PACKED_ROWS = 8192
#: Sums leave the tasks as limbs of so many bits, so that adding them up never overflows.
LIMB = 40
LIMBS = 4
_LONG = 1 << 63


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    """Integers of a column of vectors, as packed by ``_packed``."""
    sizes = np.diff(np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1])
    out = np.empty((len(column), dims), np.int64)
    for width in np.unique(sizes // dims):
        own = np.flatnonzero(sizes == width * dims)
        part = b"".join(column.take(pa.array(own)).to_pylist())
        out[own] = np.frombuffer(part, f"i{width}").reshape(-1, dims)
    return out


def _packed(x: np.ndarray) -> pa.Array:
    """Every row of integers in the narrowest type that holds it, so equal rows are equal bytes."""
    most = np.maximum(x.max(1), -1 - x.min(1))
    width = np.select([most < 1 << 7, most < 1 << 15, most < 1 << 31], [1, 2, 4], 8)
    return pa.array([row.astype(f"i{w}").tobytes() for row, w in zip(x, width)], pa.binary())


def scatter(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(sums, cross-products) of the columns of an integer matrix, as Python integers."""
    low = x.min(0)
    shifted = (x - low).view(np.uint64)  # right even where the difference exceeds a signed number
    bits = max(1, int(shifted.max()).bit_length())
    words = -(-len(x) // 64)
    planes = np.zeros((x.shape[1], bits, words * 8), np.uint8)
    for b in range(bits):
        row = np.packbits((shifted >> np.uint64(b)).astype(np.uint8) & 1, axis=0)
        planes[:, b, : len(row)] = row.T
    planes = planes.reshape(-1, words * 8).view(np.uint64)
    common = np.zeros((len(planes), len(planes)), np.int64)
    for i in range(len(planes)):
        common[i, i:] = np.bitwise_count(planes[i:] & planes[i]).sum(1, dtype=np.int64)
    common = np.maximum(common, common.T)
    exact = np.int64 if 2 * bits + len(x).bit_length() < 62 else object
    power = np.array([1 << b for b in range(bits)], exact)
    by_plane = common.astype(exact).reshape(x.shape[1], bits, x.shape[1], bits)
    cross = ((by_plane * power).sum(3) * power[:, None]).sum(1).astype(object)
    sums = (common.diagonal().astype(exact).reshape(-1, bits) * power).sum(1).astype(object)
    low = low.astype(object)
    return sums + len(x) * low, cross + np.outer(low, sums) + np.outer(sums, low) + len(x) * np.outer(low, low)


class Whitening(NamedTuple):
    """Fitted on ``n`` different vectors with these sums: unit eigenvectors in columns, by falling eigenvalue."""

    n: int
    sums: np.ndarray
    vectors: np.ndarray
    values: np.ndarray
    explained: np.ndarray
    identity_error: float


def solve(n: int, sums: np.ndarray, cross: np.ndarray, components: int = COMPONENTS) -> Whitening:
    """Eigenvectors of the covariance, of which only directions with any variance are kept."""
    centred = n * cross - np.outer(sums, sums)  # n * n times the covariance
    covariance = np.array([[v / (n * n) for v in row] for row in centred.tolist()])
    values, vectors = np.linalg.eigh(covariance)
    trace = sum(centred.diagonal().tolist()) / (n * n)
    order = [i for i in np.argsort(-values, kind="stable")[:components] if values[i] > 1e-12 * trace]
    values, vectors = values[order], vectors[:, order]
    scaled = vectors / np.sqrt(values)
    error = np.abs(scaled.T @ covariance @ scaled - np.eye(len(order))).max(initial=0.0)
    return Whitening(n, sums, vectors, values, values / trace if trace else values, float(error))


def whiten_vectors(vectors: DataFrame, components: int = COMPONENTS, scale: int = SCALE, id_col: str = "vec_id",
                   vector_col: str = "embedding") -> DataFrame:
    """The first ``components`` whitened components of every usable row of ``vectors``.

    Entries c become the integers floor(``scale`` * c). The fit takes each different vector
    once. Returns (<id_col>, component, n, deviation, whitened, explained, identity_error), a row per row and component:
    ``deviation`` is the exact sum over dimensions of (n * x - sum)^2, null where it exceeds a long, and
    ``explained`` the component's share of the variance. Rows whose vector is null, empty or holds null or
    non-finite entries are left out, and so are vectors of another length than most have.
    Repeated rows are kept. Directions without variance have no component, so equal vectors alone give no rows.
    Only sums over all rows, whose number depends on the dimensions, reach the driver.
    """
    fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).filter(
        (F.size("vector") > 0) & fine)
    size = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    kind = vectors.schema[id_col].dataType.simpleString()
    kinds = (f"id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double")
    if size is None:
        return vectors.limit(0).select(F.col(id_col).alias("id")).selectExpr(
            "id", *[f"cast(null as {x.split()[1]}) as {x.split()[0]}" for x in kinds.split(", ")[1:]]).withColumnRenamed("id", id_col)
    dims = size.n
    rows = rows.filter(F.size("vector") == dims)

    def integers(column: pa.Array) -> np.ndarray:
        scaled = np.floor(column.flatten().to_numpy().reshape(-1, dims) * scale)
        return np.clip(scaled, -_LONG, _LONG - 1024).astype(np.int64)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.record_batch([_packed(integers(batch.column(0)))], names=["x"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, np.zeros((dims + 1, dims), object)
        for batch in (b.slice(i, PACKED_ROWS) for b in batches for i in range(0, b.num_rows, PACKED_ROWS)):
            sums, cross = scatter(_matrix(batch.column(0), dims))
            n += batch.num_rows
            total[0] += sums
            total[1:] += cross
        if n:
            cells = [n, *total.ravel().tolist()]
            limbs = [[(v >> LIMB * i) & ((1 << LIMB) - 1) for v in cells] for i in range(LIMBS - 1)]
            yield pa.record_batch([pa.array(range(len(cells)), pa.int32()), *(pa.array(x, pa.int64()) for x in limbs),
                                   pa.array([v >> LIMB * (LIMBS - 1) for v in cells], pa.int64())],
                                  names=["cell", *(f"limb{i}" for i in range(LIMBS))])

    different = rows.select("vector").mapInArrow(pack, "x binary").distinct()
    limbs = [f"limb{i}" for i in range(LIMBS)]
    found = (different.mapInArrow(add_up, "cell int, " + ", ".join(f"{x} long" for x in limbs))
             .groupBy("cell").agg(*[F.sum(x).alias(x) for x in limbs]).toArrow())
    cells = [0] * (1 + dims + dims * dims)
    for cell, *parts in zip(*(found.column(i).to_pylist() for i in range(1 + LIMBS))):
        cells[cell] = sum(v << LIMB * i for i, v in enumerate(parts))
    sums = np.array(cells[1 : dims + 1], object)
    fit = solve(cells[0], sums, np.array(cells[dims + 1 :], object).reshape(dims, dims), components)
    shared = vectors.sparkSession.sparkContext.broadcast(fit)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fit = shared.value
        found = len(fit.values)
        largest = max(map(abs, fit.sums.tolist()))
        for batch in (b.slice(i, PACKED_ROWS) for b in batches for i in range(0, b.num_rows, PACKED_ROWS)):
            x = integers(batch.column(1))
            most = fit.n * int(np.abs(x.astype(float)).max() + 1) + largest
            exact = np.int64 if most * most * dims < _LONG else object
            centred = x.astype(exact) * fit.n - fit.sums.astype(exact)
            deviation = (centred * centred).sum(1).tolist()
            whitened = (centred.astype(float) / fit.n) @ fit.vectors / np.sqrt(fit.values)
            every = lambda value, kind: pa.array(np.tile(value, batch.num_rows), kind)
            at = pa.array(np.repeat(np.arange(batch.num_rows), found))
            yield pa.record_batch([
                batch.column(0).take(at), every(np.arange(1, found + 1), pa.int32()), every([fit.n] * found, pa.int64()),
                pa.array([v if v < _LONG else None for v in deviation], pa.int64()).take(at), pa.array(whitened.ravel()),
                every(fit.explained, pa.float64()), every([fit.identity_error] * found, pa.float64())],
                names=["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.select("id", "vector").mapInArrow(project, kinds).withColumnRenamed("id", id_col)
