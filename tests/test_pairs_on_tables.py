"""Approximate name pairs on the tables: never a false pair, recall of at least 0.9."""

from rostermill.plans import dedupe


def test_approx_pairs_precision_and_recall(spark, sf001):
    exact = {(r["name_a"], r["name_b"]) for r in dedupe.similar_name_pairs(spark, sf001).collect()}
    approx = dedupe.approx_similar_names(spark, sf001).collect()
    got = {(r["name_a"], r["name_b"]) for r in approx}
    assert got <= exact
    assert all(r["similarity"] >= 0.55 - 1e-9 for r in approx)
    assert len(got) >= 0.9 * len(exact)
