"""Column functions on small hand-built rows, including odd ones (NBSP, decomposed accents, formulas).

All names, addresses and phone numbers here are made up for the tests.
"""

import unicodedata

import pytest
from pyspark.sql import functions as F

from rostermill.functions import (
    candidate_tier,
    ellipsize,
    email_domain_type,
    escape_csv_cell,
    fold_diacritics,
    js_trim,
    normalize_company,
    normalize_email,
    normalize_person_name,
    pair_hash,
    parse_company_size,
    phone_valid,
    sort_name_tokens,
    trigram_similarity,
)


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("raw,want", [
    ("  Foo.Bar@Example.COM ", "foo.bar@example.com"),
    ("f.o.o+news@GMAIL.com", "foo@gmail.com"),
    ("foo.bar+x@googlemail.com", "foobar@gmail.com"),
    ("+tag@gmail.com", None),
    ("a.b+c@outlook.com", "a.b+c@outlook.com"),
    ("no-at-sign", None),
    ("two@@at.com", None),
    ("x@y.c", None),
    ("in side@x.com", None),
    (" lead@co.vn　", "lead@co.vn"),
    (None, None),
    ("", None),
])
def test_normalize_email(spark, raw, want):
    assert one(spark, normalize_email, raw) == want


def test_normalize_email_is_idempotent(spark):
    df = spark.createDataFrame([("F.o.O+x@GMail.com",), (" A@B.CO ",)], "v string")
    once = df.select(normalize_email(F.col("v")).alias("v"))
    twice = once.select(normalize_email(F.col("v")).alias("v"))
    assert once.collect() == twice.collect()


@pytest.mark.parametrize("raw", ["Nguyễn Đức Anh", "Trần Thị Bích", "Ærø Straße łódź", "Phạm Văn Đồng"])
def test_fold_matches_unicode_decomposition(spark, raw):
    want = "".join(c for c in unicodedata.normalize("NFD", raw) if not 0x300 <= ord(c) <= 0x36F)
    want = want.replace("đ", "d").replace("Đ", "D")
    assert one(spark, fold_diacritics, raw) == want
    decomposed = unicodedata.normalize("NFD", raw)
    assert one(spark, fold_diacritics, decomposed) == want


@pytest.mark.parametrize("raw,want", [
    ("  NGUYỄN   Văn  Đức!! ", "nguyen van duc"),
    ("!!!", None),
    ("Иван", None),
    ("O'Brien-Smith", "o brien smith"),
    (None, None),
])
def test_person_name(spark, raw, want):
    assert one(spark, normalize_person_name, raw) == want


def test_sorted_tokens_ignore_word_order(spark):
    a = one(spark, lambda c: sort_name_tokens(normalize_person_name(c)), "Nguyễn Văn An")
    b = one(spark, lambda c: sort_name_tokens(normalize_person_name(c)), "An Nguyễn Văn")
    assert a == b == "an nguyen van"


@pytest.mark.parametrize("raw,want", [
    ("Công ty Cổ phần FPT Software Ltd.", "fpt software"),
    ("CÔNG TY TNHH MTV Sao Việt", "sao viet"),
    ("Cty CP Orion Tech Foods LLC", "orion tech foods"),
    ("ctyabc", "abc"),
    ("Bluepine Works Holdings Inc", "bluepine works"),
    ("Osprey Dental Group", "osprey dental"),
    ("Company", "company"),
    ("Công ty", "cong ty"),
    ("Group Holdings Ltd", "group"),
    ("   ", None),
    (None, None),
])
def test_normalize_company(spark, raw, want):
    assert one(spark, normalize_company, raw) == want


@pytest.mark.parametrize("raw,want", [
    ("0912 345 678", True),
    ("+84 912 345 678", True),
    ("(028) 3822-1234", True),
    ("123", False),
    ("+1 415 555 0100", False),
    ("0912abc678", False),
    (" 0912.345.678 ", True),
    ("   ", None),
    (None, None),
])
def test_phone_valid(spark, raw, want):
    assert one(spark, phone_valid, raw) == want


@pytest.mark.parametrize("raw,want", [
    ("1,500 nhân sự", 1500), ("50-200", 50), ("1.5k", 15), ("hai trăm", None), ("~80", 80),
    ("99999999999", None), (None, None),
])
def test_company_size(spark, raw, want):
    assert one(spark, parse_company_size, raw) == want


@pytest.mark.parametrize("raw,want", [
    ("=SUM(A1)", "'=SUM(A1)"), ("+84 9", "'+84 9"), ("-5", "'-5"), ("@x", "'@x"),
    ('say "hi"', '"say ""hi"""'), ("a,b", '"a,b"'), ("=a,b", '"\'=a,b"'), ("line\nbreak", '"line\nbreak"'),
    ("plain", "plain"), (None, ""),
])
def test_escape_csv_cell(spark, raw, want):
    assert one(spark, escape_csv_cell, raw) == want


def test_escape_numbers(spark):
    df = spark.createDataFrame([(-5,)], "v int")
    assert df.select(escape_csv_cell(F.col("v")).alias("r")).first()["r"] == "'-5"


@pytest.mark.parametrize("raw,want", [
    (" ﻿ x y  \t\r\n", "x y"), ("　", ""), (None, None),
])
def test_js_trim(spark, raw, want):
    assert one(spark, js_trim, raw) == want


def test_ellipsize(spark):
    assert one(spark, ellipsize, "x" * 60) == "x" * 60
    assert one(spark, ellipsize, "y" * 61) == "y" * 60 + "…"


def test_email_domain_type(spark):
    assert one(spark, email_domain_type, "A@GMAIL.COM") == "free"
    assert one(spark, email_domain_type, "a@acme.vn") == "company"
    assert one(spark, email_domain_type, "bad") == "none"
    assert one(spark, email_domain_type, None) == "none"


def _py_trigrams(t):
    out = set()
    for w in t.split(" "):
        if w:
            p = "  " + w + " "
            out |= {p[i:i + 3] for i in range(len(p) - 2)}
    return out


@pytest.mark.parametrize("a,b", [
    ("an nguyen van", "an nguyen van"), ("an nguyen van", "nguyen van"), ("a", "b"), ("ab cd", "cd ab x"),
    ("fpt software", "fpt"), ("", "x"),
])
def test_trigram_similarity_matches_set_definition(spark, a, b):
    df = spark.createDataFrame([(a, b)], "a string, b string")
    got = df.select(trigram_similarity(F.col("a"), F.col("b")).alias("s")).first()["s"]
    ta, tb = _py_trigrams(a), _py_trigrams(b)
    want = len(ta & tb) / len(ta | tb) if ta | tb else 0.0
    assert got == pytest.approx(want)


def test_similarity_with_null_is_zero(spark):
    df = spark.createDataFrame([(None, "x")], "a string, b string")
    assert df.select(trigram_similarity(F.col("a"), F.col("b")).alias("s")).first()["s"] == 0.0


@pytest.mark.parametrize("n,c,want", [
    (11 / 20, 3 / 10, 1), (0.549, 0.9, None), (9 / 10, 1 / 5, 2), (0.9, 0.19, None), (1.0, 0.25, 2), (0.6, 0.3, 1),
])
def test_candidate_tier_bounds_inclusive(spark, n, c, want):
    df = spark.createDataFrame([(n, c)], "n double, c double")
    assert df.select(candidate_tier(F.col("n"), F.col("c")).alias("t")).first()["t"] == want


def test_pair_hash_is_order_free(spark):
    import hashlib

    df = spark.createDataFrame([("b", "a")], "x string, y string")
    got = df.select(pair_hash(F.col("x"), F.col("y")).alias("h"), pair_hash(F.col("y"), F.col("x")).alias("g")).first()
    assert got["h"] == got["g"] == hashlib.sha256(b"a:b").hexdigest()
