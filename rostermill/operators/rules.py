"""Rule sets: validation as a DataFrame job, compilation of a valid set into one Column.

A rule set is JSON text ``{version, rules: [{field, op, ...params, points}]}``
stored with its history in a table. :func:`rule_report` checks every stored
set with Spark's VARIANT functions, so JSON value types are checked exactly
(a version "5" given as text is not an integer). :func:`compile_rules` turns
one valid set into a single Column expression: every rule is a ``CASE WHEN``
and the score is their capped sum, evaluated in one code-generated stage.
"""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostermill.functions.contact import email_domain_type, normalize_email, phone_valid
from rostermill.functions.text import fold_for_match

OPS = ("contains_any", "in", "between", "equals", "is_company_domain")
FIELDS = ("fullName", "email", "companyName", "title", "industry", "companySize", "phone", "phoneValid")
TEXT_FIELDS = ("fullName", "email", "companyName", "title", "industry", "phone")
SCORE_CAP = 100

# The rule set used when no stored set is valid: title of a finance decision
# maker, 20-500 staff, target industries, a valid phone, a company email.
DEFAULT_RULES = {
    "version": 1,
    "rules": [
        {"field": "title", "op": "contains_any",
         "values": ["cfo", "chief financial", "finance director", "ke toan truong", "head of finance"], "points": 30},
        {"field": "companySize", "op": "between", "min": 20, "max": 500, "points": 25},
        {"field": "industry", "op": "in", "values": ["manufacturing", "retail", "ecommerce"], "points": 15},
        {"field": "phoneValid", "op": "equals", "value": True, "points": 10},
        {"field": "email", "op": "is_company_domain", "points": 10},
    ],
}

_NUMERIC = "^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def _vtype(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def _is_integer(v: Column, path: str) -> Column:
    num = F.try_variant_get(v, path, "double")
    return _vtype(v, path).rlike(_NUMERIC) & num.isNotNull() & (num == F.floor(num))


def _is_number(v: Column, path: str) -> Column:
    return _vtype(v, path).rlike(_NUMERIC) & F.try_variant_get(v, path, "double").isNotNull()


def _unless(holds: Column) -> Column:
    """True when ``holds`` is false or null, as it is for a key that is missing."""
    return ~F.coalesce(holds, F.lit(False))


def rule_violation(r: Column) -> Column:
    """First problem of one rule (a VARIANT), or null when the rule is valid."""
    op = F.try_variant_get(r, "$.op", "string")
    field = F.try_variant_get(r, "$.field", "string")
    op_ok = (_vtype(r, "$.op") == "STRING") & op.isin(*OPS)
    field_ok = (_vtype(r, "$.field") == "STRING") & field.isin(*FIELDS)
    values = F.try_variant_get(r, "$.values", "array<variant>")
    values_ok = (
        values.isNotNull()
        & (F.size(values) >= 1)
        & F.forall(values, lambda x: F.schema_of_variant(x) == "STRING")
    )
    value_t = _vtype(r, "$.value")
    equals_ok = (
        F.when(field == "phoneValid", value_t == "BOOLEAN")
        .when(field == "companySize", _is_number(r, "$.value"))
        .otherwise(value_t == "STRING")
    )
    return (
        F.when(_unless(F.schema_of_variant(r).startswith("OBJECT")), F.lit("rule_not_object"))
        .when(_unless(op_ok), F.lit("unknown_op"))
        .when(_unless(field_ok), F.lit("unknown_field"))
        .when(_unless(_is_integer(r, "$.points")), F.lit("points_not_integer"))
        .when(op.isin("contains_any", "in") & _unless(values_ok), F.lit("values_not_non_empty_text_list"))
        .when(op.isin("contains_any", "in") & field.isin("companySize", "phoneValid"),
              F.lit("field_type_mismatch"))
        .when((op == "between") & _unless(_is_number(r, "$.min") & _is_number(r, "$.max")),
              F.lit("range_not_numeric"))
        .when((op == "between") & (field != "companySize"), F.lit("field_type_mismatch"))
        .when((op == "equals") & _unless(equals_ok), F.lit("field_type_mismatch"))
    )


def rule_report(configs: DataFrame) -> DataFrame:
    """Every violation of every stored rule set, plus one (config_id, -1, null) row per valid set.

    Set-level problems (not JSON, version not an integer, rules not an array)
    have a null rule index; rule problems carry the 0-based rule index.
    """
    v = F.try_parse_json(F.col("rules"))
    parsed = configs.select("config_id", v.alias("_v"))
    set_reason = (
        F.when(F.col("_v").isNull(), F.lit("invalid_json"))
        .when(_unless(_is_integer(F.col("_v"), "$.version")), F.lit("version_not_integer"))
        .when(_unless(_vtype(F.col("_v"), "$.rules").startswith("ARRAY")), F.lit("rules_not_array"))
    )
    with_set = parsed.withColumn("_set_reason", set_reason)
    rules = with_set.select(
        "config_id",
        F.posexplode_outer(F.try_variant_get(F.col("_v"), "$.rules", "array<variant>")).alias("rule_index", "_r"),
    ).filter(F.col("_r").isNotNull() | F.col("rule_index").isNotNull())
    rule_rows = rules.select(
        "config_id", F.col("rule_index").cast("int").alias("rule_index"), rule_violation(F.col("_r")).alias("reason")
    ).filter(F.col("reason").isNotNull())
    set_rows = with_set.filter(F.col("_set_reason").isNotNull()).select(
        "config_id", F.lit(None).cast("int").alias("rule_index"), F.col("_set_reason").alias("reason")
    )
    problems = set_rows.unionByName(rule_rows)
    valid = configs.select("config_id").join(problems.select("config_id"), "config_id", "left_anti").select(
        "config_id", F.lit(-1).alias("rule_index"), F.lit(None).cast("string").alias("reason")
    )
    return problems.unionByName(valid)


def valid_configs(configs: DataFrame) -> DataFrame:
    """Stored configs whose rule set has no violation."""
    ok = rule_report(configs).filter(F.col("rule_index") == -1).select("config_id")
    return configs.join(ok, "config_id", "left_semi")


def latest_valid_rules(configs: DataFrame) -> dict[str, Any]:
    """The rule set of the valid config with the latest updated_at, or the default set.

    Reads a single small configuration row to the driver, where the rule set is
    compiled into a column expression.
    """
    row = valid_configs(configs).orderBy(F.col("updated_at").desc(), F.col("config_id").desc()).select("rules").first()
    return json.loads(row["rules"]) if row else DEFAULT_RULES


def rule_inputs(leads_cols: dict[str, Column]) -> dict[str, Column]:
    """Rule field name -> column, from lead columns (email falls back to the raw text)."""
    email = leads_cols["email"]
    return {
        "fullName": leads_cols["full_name"],
        "email": F.coalesce(normalize_email(email), email),
        "companyName": leads_cols["company_name"],
        "title": leads_cols["title"],
        "industry": leads_cols["industry"],
        "companySize": leads_cols["company_size"],
        "phone": leads_cols["phone"],
        "phoneValid": phone_valid(leads_cols["phone"]),
        "_email_type": email_domain_type(email),
    }


def _fold_value(v: str) -> Column:
    return fold_for_match(F.lit(v))


def rule_condition(rule: dict[str, Any], inputs: dict[str, Column]) -> Column:
    """Boolean column for one valid rule; a null field never matches."""
    op = rule["op"]
    if op == "is_company_domain":
        return inputs["_email_type"] == "company"
    col = inputs[rule["field"]]
    if op == "contains_any":
        folded = fold_for_match(col)
        hits = [folded.contains(_fold_value(v)) for v in rule["values"] if v != ""]
        cond = F.lit(False)
        for h in hits:
            cond = cond | h
        return col.isNotNull() & cond
    if op == "in":
        return col.isNotNull() & fold_for_match(col).isin(*[_fold_value(v) for v in rule["values"]])
    if op == "between":
        return col.isNotNull() & (col >= F.lit(rule["min"])) & (col <= F.lit(rule["max"]))
    if op == "equals":
        value = rule["value"]
        if isinstance(value, bool):
            return col.isNotNull() & (col == F.lit(value))
        if isinstance(value, (int, float)):
            return col.isNotNull() & (col.cast("double") == F.lit(float(value)))
        return col.isNotNull() & (fold_for_match(col) == _fold_value(value))
    raise ValueError(f"unknown rule op {op!r}")


def compile_rules(rule_set: dict[str, Any], leads_cols: dict[str, Column]) -> Column:
    """Score column: least(100, sum of points of matching rules); 0 when nothing matches."""
    inputs = rule_inputs(leads_cols)
    total = F.lit(0)
    for rule in rule_set.get("rules", []):
        pts = int(rule["points"])
        total = total + F.when(F.coalesce(rule_condition(rule, inputs), F.lit(False)), F.lit(pts)).otherwise(0)
    return F.least(F.lit(SCORE_CAP), total).cast("int")


def lead_columns(df: DataFrame | None = None) -> dict[str, Column]:
    names = ("full_name", "email", "company_name", "title", "industry", "company_size", "phone")
    return {n: F.col(n) for n in names}
