"""Rule sets, rule scores, reply parsing and the unit-wise model path, on made-up rows."""

import datetime
import json

import pandas as pd
import pytest
from pyspark.sql import functions as F
from rostermill.operators import rules, scoring

LEADS = ("id string, email string, full_name string, company_name string, title string, industry string, "
         "company_size int, phone string, archived_at timestamp, created_at timestamp")


def test_rule_report(spark):
    sets = [
        (1, json.dumps(rules.DEFAULT_RULES)),
        (2, '{"version": "2", "rules": []}'),
        (3, '{"version": 3, "rules": [{"field": "title", "op": "regex", "values": ["x"], "points": 1},'
            ' {"field": "companySize", "op": "in", "values": ["1"], "points": 1},'
            ' {"field": "title", "op": "contains_any", "values": [], "points": 1},'
            ' {"field": "phone", "op": "in", "values": ["1"], "points": 2.5},'
            ' {"field": "phoneValid", "op": "equals", "value": "yes", "points": 1},'
            ' {"field": "fullName", "op": "between", "min": 1, "max": 2, "points": 1},'
            ' {"field": "companySize", "op": "equals", "value": 10.0, "points": -3}]}'),
        (4, '{"version": 4, "rules": ['),
        (5, '{"version": 5, "rules": {}}'),
    ]
    df = spark.createDataFrame(sets, "config_id int, rules string")
    got = {(r["config_id"], r["rule_index"]): r["reason"] for r in rules.rule_report(df).collect()}
    assert got == {
        (1, -1): None,
        (2, None): "version_not_integer",
        (3, 0): "unknown_op", (3, 1): "field_type_mismatch", (3, 2): "values_not_non_empty_text_list",
        (3, 3): "points_not_integer", (3, 4): "field_type_mismatch", (3, 5): "field_type_mismatch",
        (4, None): "invalid_json",
        (5, None): "rules_not_array",
    }


RULES = [
    ({"field": "title", "op": "contains_any", "values": ["x"], "points": 1}, ["unknown_field", "unknown_op", "values_not_non_empty_text_list", "points_not_integer"]),
    ({"field": "companySize", "op": "between", "min": 1, "max": 2, "points": 1}, ["unknown_field", "unknown_op", "range_not_numeric", "range_not_numeric", "points_not_integer"]),
    ({"field": "phoneValid", "op": "equals", "value": True, "points": 1}, ["unknown_field", "unknown_op", "field_type_mismatch", "points_not_integer"]),
    ({"field": "companySize", "op": "equals", "value": 5, "points": 1}, ["unknown_field", "unknown_op", "field_type_mismatch", "points_not_integer"]),
    ({"field": "email", "op": "is_company_domain", "points": 1}, ["unknown_field", "unknown_op", "points_not_integer"]),
]


def test_every_missing_or_null_key_is_reported(spark):
    sets, wanted = [], {}
    for rule, reasons in RULES:
        for key, reason in zip(rule, reasons, strict=True):
            for broken in ({k: v for k, v in rule.items() if k != key}, rule | {key: None}):
                wanted[len(sets), 1] = reason
                sets.append({"version": 1, "rules": [rule, broken]})
    for broken, reason in (({"rules": []}, "version_not_integer"), ({"version": 1}, "rules_not_array"),
                           ({"version": 1, "rules": None}, "rules_not_array"), ([], "version_not_integer")):
        wanted[len(sets), None] = reason
        sets.append(broken)
    wanted[len(sets), 0], wanted[len(sets), 1] = "rule_not_object", "rule_not_object"
    sets.append({"version": 1, "rules": [None, "x"]})
    wanted[len(sets), -1] = None
    sets.append({"version": 1, "rules": [r for r, _ in RULES]})
    df = spark.createDataFrame([(i, json.dumps(s)) for i, s in enumerate(sets)], "config_id int, rules string")
    assert {(r.config_id, r.rule_index): r.reason for r in rules.rule_report(df).collect()} == wanted
    assert [r.config_id for r in rules.valid_configs(df).collect()] == [len(sets) - 1]


def py_score(rule_set, lead):
    import unicodedata

    def fold(s):
        s = "".join(c for c in unicodedata.normalize("NFD", s) if not 0x300 <= ord(c) <= 0x36F)
        return s.replace("đ", "d").replace("Đ", "D").lower()

    total = 0
    for r in rule_set["rules"]:
        v = lead.get(r["field"])
        op = r["op"]
        hit = False
        if op == "is_company_domain":
            hit = lead["_domain_type"] == "company"
        elif v is None:
            hit = False
        elif op == "contains_any":
            hit = any(fold(x) in fold(v) for x in r["values"] if x)
        elif op == "in":
            hit = fold(v) in {fold(x) for x in r["values"]}
        elif op == "between":
            hit = r["min"] <= v <= r["max"]
        elif op == "equals":
            hit = v == r["value"] if not isinstance(r["value"], str) else fold(v) == fold(r["value"])
        total += r["points"] if hit else 0
    return min(100, total)


def test_compiled_rules_match_python_evaluation(spark):
    rule_set = {"version": 1, "rules": rules.DEFAULT_RULES["rules"] + [
        {"field": "industry", "op": "equals", "value": "Bán lẻ", "points": 15},
        {"field": "companySize", "op": "between", "min": 1000, "max": 100000, "points": -20},
        {"field": "phoneValid", "op": "equals", "value": False, "points": -5},
        {"field": "title", "op": "contains_any", "values": ["giám đốc", ""], "points": 40},
    ]}
    rows = [
        ("1", "a@acme.vn", "An", "Acme", "Kế Toán Trưởng", "Retail", 50, "0912345678", None, None),
        ("2", "b@gmail.com", "Binh", None, "Giam doc", "ban le", 5000, "123", None, None),
        ("3", None, None, None, None, None, None, None, None, None),
        ("4", "bad-email", "Chau", "X", "CFO; Head of Finance", "manufacturing", 20, "+84 912 345 678", None, None),
    ]
    df = spark.createDataFrame(rows, LEADS)
    got = {r["id"]: r["s"] for r in df.select("id", rules.compile_rules(rule_set, rules.lead_columns()).alias("s")).collect()}
    facts = {
        "1": {"title": "Kế Toán Trưởng", "companySize": 50, "industry": "Retail", "phoneValid": True, "_domain_type": "company"},
        "2": {"title": "Giam doc", "companySize": 5000, "industry": "ban le", "phoneValid": False, "_domain_type": "free"},
        "3": {"_domain_type": "none"},
        "4": {"title": "CFO; Head of Finance", "companySize": 20, "industry": "manufacturing", "phoneValid": True,
              "_domain_type": "none"},
    }
    assert got == {k: py_score(rule_set, v) for k, v in facts.items()}


def test_model_units_fail_independently(spark):
    prompts = spark.createDataFrame([(f"l{i:03d}", f"prompt {i}") for i in range(60)], "lead_id string, prompt string")

    def flaky(unit: pd.DataFrame) -> pd.DataFrame:
        if "l007" in set(unit["lead_id"]):
            raise RuntimeError("model unavailable")
        return pd.DataFrame({"lead_id": unit["lead_id"], "score": 50, "reason": "ok"})

    out = {r["lead_id"]: r for r in scoring.score_with_model(prompts, flaky, 25, total=60).collect()}
    assert len(out) == 60
    failed = [k for k, r in out.items() if r["error"]]
    assert "l007" in failed and len(failed) <= 25
    assert all(out[k]["score"] == 50 for k in out if k not in failed)


def test_cache_hit_skips_lead_and_failed_keeps_old_score(spark):
    t0 = datetime.datetime(2026, 1, 1)
    old = spark.createDataFrame([
        ("a", "ai", 40, "old", "h1", "m", "completed", None, t0, t0),
        ("b", "ai", 30, "old b", "h0", "m", "completed", None, t0, t0),
        ("c", "ai", 20, "old c", "h0", "m", "failed", "boom", t0, t0),
    ], "lead_id string, kind string, score int, reason string, input_hash string, model string, status string, "
       "error string, scored_at timestamp, updated_at timestamp")
    selected = spark.createDataFrame([("a", "h1"), ("b", "h2"), ("c", "h0")], "id string, input_hash string")
    misses = {r["id"] for r in scoring.cache_misses(selected, old).collect()}
    assert misses == {"b", "c"}
    results = spark.createDataFrame([("b", None, None, "timeout", "h2", "m"), ("c", 90, "great", None, "h0", "m")],
                                    "lead_id string, score int, reason string, error string, input_hash string, model string")
    merged = {r["lead_id"]: r for r in scoring.upsert_model_scores(old, results, F.lit(datetime.datetime(2027, 1, 1))).collect()}
    assert (merged["b"]["score"], merged["b"]["status"], merged["b"]["error"], merged["b"]["input_hash"]) == (30, "failed", "timeout", "h2")
    assert (merged["c"]["score"], merged["c"]["status"], merged["c"]["error"]) == (90, "completed", None)
    assert merged["a"]["score"] == 40 and merged["a"]["scored_at"] == t0


def test_export_file_has_bom_crlf_and_order(spark, sf001, scratch):
    import glob

    from rostermill.operators.exporting import write_csv
    from rostermill.plans import leads

    lines = leads.export_csv_lines(spark, sf001)
    write_csv(lines, f"{scratch}/many")
    write_csv(lines, f"{scratch}/one", single_file=True)
    want = [r["line"] for r in lines.orderBy("line_no").collect()]
    for folder in ("many", "one"):
        parts = sorted(glob.glob(f"{scratch}/{folder}/part-*"))
        data = b"".join(open(p, "rb").read() for p in parts)
        assert data.startswith("\ufeff".encode())
        text = data.decode("utf-8")[1:]
        assert text.endswith("\r\n")
        assert text.split("\r\n")[:-1] == want
    assert len(glob.glob(f"{scratch}/one/part-*")) == 1
    assert want[0].startswith("ID,Full name,Email,Company")


def test_backtest_equals_comparing_all_pairs(spark):
    import random

    rng = random.Random(3)
    t0 = datetime.datetime(2026, 1, 1)
    leads = [(f"l{i}", rng.choice(["CFO", "CEO", None]), rng.choice([10, 50, 400, None]), rng.choice(["won", "lost", "lost", "new", "Won"]),
              t0 if i % 9 == 0 else None) for i in range(150)]
    df = spark.createDataFrame([(i, f"{i}@x.vn", None, None, title, None, size, None, gone, t0, status) for i, title, size, status, gone in leads],
                               LEADS + ", status string")
    title = {"field": "title", "op": "contains_any", "values": ["cfo"], "points": 7}
    size = {"field": "companySize", "op": "between", "min": 20, "max": 100, "points": -4}
    sets = [[title, size], [title], [], [{"op": "in"}]]
    configs = spark.createDataFrame([(i, json.dumps({"version": 1, "rules": s})) for i, s in enumerate(sets)], "config_id int, rules string")
    found = {r.config_id: tuple(r)[1:] for r in scoring.backtest_rule_sets(df, configs).collect()}
    assert sorted(found) == [0, 1, 2]
    for i, rule_set in enumerate(sets[:3]):
        points = lambda r: (7 * (r[1] == "CFO") * (title in rule_set)) - 4 * (r[2] == 50) * (size in rule_set)
        won, lost = ([points(r) for r in leads if r[3] == s and r[4] is None] for s in ("won", "lost"))
        ahead = sum((w > x) + 0.5 * (w == x) for w in won for x in lost) / len(won) / len(lost)
        assert found[i] == pytest.approx((len(won), len(lost), sum(won) / len(won), sum(lost) / len(lost), ahead))
    assert [tuple(r)[1:] for r in scoring.backtest_rule_sets(df.filter("status = 'new'"), configs).collect()] == [(0, 0, None, None, None)] * 3
    assert scoring.backtest_rule_sets(df, configs.limit(0)).count() == 0
