"""Whitening and nearest neighbours against plain versions; all rows are made up."""

import math
from fractions import Fraction
from functools import reduce

import numpy as np
import pytest

from rostermill.llm import nearest
from rostermill.llm.nearest import nearest_vectors
from rostermill.llm.whitening import scatter, whiten_vectors

ROWS = "vec_id long, embedding array<float>, label int, component int, score double, id string"
EXTRA = (1, 2, 3.0, "x")
ODD = [None, [], [0.0] * 8, [None] * 8, [float("nan")] * 8, [float("inf")] * 8, [1.0, 2.0]]


def table(spark, vectors, first=0):
    rows = [(first + i, None if v is None else [None if c is None else float(c) for c in v], *EXTRA) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, ROWS).repartition(3)


@pytest.mark.parametrize("low,high", [(-256, 256), (0, 1), (-(1 << 40), 1 << 40), (-(1 << 63), (1 << 63) - 1)])
def test_bit_planes_give_exact_cross_products(low, high):
    x = np.random.default_rng(1).integers(low, high, (131, 5), endpoint=True)
    rows = x.astype(object)
    sums, cross = scatter(x)
    assert (sums == rows.sum(0)).all() and (cross == rows.T @ rows).all()


def test_whitening_equals_exact_arithmetic(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(400, 8)) * [3, 1, 2, 1, 1, 0.5, 1, 0] @ np.linalg.qr(rng.normal(size=(8, 8)))[0]
    vectors = np.concatenate([vectors, vectors[:100]]).astype(np.float32)
    found = whiten_vectors(table(spark, [*vectors.tolist(), *ODD]))
    rows = {(r.vec_id, r.component): r for r in found.collect()}
    x = [[math.floor(256 * float(c)) for c in v] for v in vectors] + [[0] * 8]  # the vector of zeros is usable
    fit = np.array(sorted({tuple(v) for v in x}), object)
    n, sums = len(fit), fit.sum(0)
    assert {i for i, _ in rows} == {*range(500), 502} and len(rows) == 4 * 501
    for i, v in zip([*range(500), 502], x):
        assert (rows[i, 1].n, rows[i, 4].deviation) == (n, sum((n * c - s) ** 2 for c, s in zip(v, sums)))
    covariance = np.array([[float(Fraction(int(n * (fit[:, i] * fit[:, j]).sum() - sums[i] * sums[j]), n * n)) for i in range(8)] for j in range(8)])
    values, components = np.linalg.eigh(covariance)
    for k in range(1, 5):
        wanted = (np.array(x, float) - (sums / n).astype(float)) @ components[:, -k] / math.sqrt(values[-k])
        got = np.array([rows[i, k].whitened for i in [*range(500), 502]])
        assert min(abs(got - wanted).max(), abs(got + wanted).max()) < 1e-9
        assert rows[0, k].explained == pytest.approx(values[-k] / values.sum(), rel=1e-9) and rows[0, k].identity_error < 1e-9


def test_whitening_without_variance_or_with_extreme_entries(spark):
    assert whiten_vectors(table(spark, [])).count() == whiten_vectors(table(spark, [[1, 2], [1, 2], None])).count() == 0
    found = whiten_vectors(table(spark, [[3e38, 1], [-3e38, 2], [0, 0]])).collect()
    assert len(found) in (3, 6) and all(r.deviation is None or r.deviation >= 0 for r in found)


def exact(vectors, ids, queries, k):
    out = {}
    for q in queries:
        scores = [(-reduce(lambda s, ab: s + float(ab[0]) * float(ab[1]), zip(vectors[q], vectors[i]), 0.0), i) for i in ids if i != q]
        out[q] = [(i, -s) for s, i in sorted(scores)[:k]]
    return out


def test_small_tables_are_searched_exactly(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(200, 8)).astype(np.float32)
    x[50:110] = x[0]  # more copies than places
    df = table(spark, [*x.tolist(), *ODD])
    found = nearest_vectors(df.unionByName(df.filter("vec_id < 9")), df.filter("vec_id % 20 = 0 or vec_id > 199"))
    rows = {}
    for r in sorted(found.collect(), key=lambda r: (r.query_id, r.rank)):
        rows.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(rows[r.query_id])
    wanted = exact(x, range(200), range(0, 200, 20), 20)
    assert rows == wanted  # the vector of two components finds none of its length


def test_recall_in_many_buckets_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK_ROWS", 100)
    monkeypatch.setattr(nearest, "SAMPLE", 200)
    rng = np.random.default_rng(4)
    x = rng.normal(size=(4000, 24))
    x[:1500] = x[0] + 0.05 * x[:1500]  # a large group of near copies
    x = (x * rng.choice([1, 5], (4000, 1))).astype(np.float32)
    found = nearest_vectors(table(spark, x.tolist()), table(spark, x[:4000:20].tolist()).selectExpr("vec_id * 20 as vec_id", "embedding"))
    got = {(r.query_id, r.vec_id) for r in found.collect()}
    scores = x[::20].astype(float) @ x.T.astype(float)
    scores[np.arange(200), np.arange(0, 4000, 20)] = -np.inf
    wanted = {(20 * i, int(j)) for i, row in enumerate(scores) for j in np.argsort(-row)[:20]}
    assert len(got) == 4000 and len(got & wanted) / 4000 > 0.9
    assert nearest_vectors(table(spark, []), table(spark, [])).count() == 0
