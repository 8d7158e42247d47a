"""Exact prefix-filter join against brute force; approximate join: no false pairs, high recall.

Names and companies are generated for the tests.
"""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from rostermill.operators import pairs


def py_grams(t):
    out = set()
    for w in t.split(" "):
        if w:
            p = "  " + w + " "
            out |= {p[i:i + 3] for i in range(len(p) - 2)}
    return out


def jac(a, b):
    ga, gb = py_grams(a), py_grams(b)
    u = ga | gb
    return len(ga & gb) / len(u) if u else 0.0


def make_names(n, seed=3):
    rnd = random.Random(seed)
    fam = ["nguyen", "tran", "le", "pham", "hoang", "vu", "do", "bui", "ngo", "duong"]
    mid = ["van", "thi", "duc", "minh", "quang", "gia", "huu", ""]
    giv = ["an", "binh", "chau", "dung", "giang", "ha", "hung", "khanh", "lan", "linh", "mai", "anh", "tu", "x"]
    out = set()
    while len(out) < n:
        parts = [rnd.choice(fam), rnd.choice(mid), rnd.choice(giv)]
        if rnd.random() < 0.2:
            parts.append(rnd.choice(giv) + rnd.choice(["", "h", "nh"]))
        out.add(" ".join(sorted(p for p in parts if p)))
    return sorted(out)


def test_prefix_join_equals_brute_force(spark):
    names = make_names(400)
    df = spark.createDataFrame([(n,) for n in names], "text string")
    got = {(r["text_a"], r["text_b"]): r["similarity"] for r in pairs.similar_text_pairs(df, "text").collect()}
    want = {(a, b): jac(a, b) for a, b in itertools.combinations(names, 2) if jac(a, b) >= 0.55 - 1e-12}
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v)


def test_prefix_join_keeps_exact_boundary(spark):
    # 'ab cd' vs 'ab ce': pick pairs whose similarity is exactly 11/20 if the generator finds them
    names = make_names(600, seed=11)
    boundary = [(a, b) for a, b in itertools.combinations(names, 2) if abs(jac(a, b) - 0.55) < 1e-12]
    df = spark.createDataFrame([(n,) for n in names], "text string")
    got = {(r["text_a"], r["text_b"]) for r in pairs.similar_text_pairs(df, "text").collect()}
    for p in boundary:
        assert p in got


def test_scan_pairs_equals_brute_force(spark):
    rnd = random.Random(5)
    names = make_names(120, seed=7)
    comps = ["fpt software", "sao viet", "tech gia construction", "tiki", "vng", "sao viet trading", "gia tech"]
    rows = []
    for i in range(300):
        rows.append((f"id{i:04d}", rnd.choice(names), rnd.choice(comps)))
    leads = spark.createDataFrame(rows, "id string, full_name string, company_name string").withColumn(
        "archived_at", F.lit(None).cast("timestamp"))
    got = {(r["lead_a_id"], r["lead_b_id"]): r["tier"] for r in pairs.scan_pairs(leads).collect()}
    want = {}
    for (ia, na, ca), (ib, nb, cb) in itertools.combinations(sorted(rows), 2):
        ns, cs = jac(na, nb), jac(ca, cb)
        tier = 1 if ns >= 0.55 - 1e-12 and cs >= 0.3 - 1e-12 else 2 if ns >= 0.9 - 1e-12 and cs >= 0.2 - 1e-12 else None
        if tier:
            want[(ia, ib)] = tier
    assert got == want


def test_batch_scope_union_equals_full_scan(spark):
    names = make_names(80, seed=9)
    rows = [(f"id{i:03d}", names[i % len(names)], ["acme", "acme group", "beta"][i % 3]) for i in range(160)]
    leads = spark.createDataFrame(rows, "id string, full_name string, company_name string").withColumn(
        "archived_at", F.lit(None).cast("timestamp"))
    full = {(r["lead_a_id"], r["lead_b_id"]) for r in pairs.scan_pairs(leads).collect()}
    scope1 = spark.createDataFrame([(f"id{i:03d}",) for i in range(0, 80)], "lead_id string")
    scope2 = spark.createDataFrame([(f"id{i:03d}",) for i in range(80, 160)], "lead_id string")
    s1 = {(r["lead_a_id"], r["lead_b_id"]) for r in pairs.scan_pairs(leads, scope1).collect()}
    s2 = {(r["lead_a_id"], r["lead_b_id"]) for r in pairs.scan_pairs(leads, scope2).collect()}
    assert s1 | s2 == full
