"""Scoring jobs over a folder of lead-store tables: rules, model, status."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rostermill.functions.model_io import DEFAULT_MODEL, build_prompt
from rostermill.functions.model_io import parse_model_output as parse_reply
from rostermill.operators import rules, scoring
from rostermill.operators.listing import active, with_scores
from rostermill.plans import sqlparts as sp
from rostermill.plans.common import attach_row, run_time
from rostermill.tables import Tables

LEAD_MODEL_COLUMNS = ("full_name", "title", "company_name", "industry", "company_size", "email", "phone")


def rule_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.rule_report(Tables(spark, tables_dir).scoring_configs)


def config_rule_set(configs: DataFrame, config_id: int) -> dict:
    import json

    row = configs.filter(F.col("config_id") == config_id).select("rules").first()
    if row is None:
        raise ValueError(f"no scoring config {config_id}")
    return json.loads(row["rules"])


def rule_scores(spark: SparkSession, tables_dir: str, config_id: int = 1) -> DataFrame:
    """Score of every lead (archived included) under one stored rule set."""
    t = Tables(spark, tables_dir)
    rule_set = config_rule_set(t.scoring_configs, config_id)
    return t.leads.select("id", rules.compile_rules(rule_set, rules.lead_columns()).alias("score"))


def backtest_rule_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each valid stored rule set tells won leads from lost ones."""
    t = Tables(spark, tables_dir)
    return scoring.backtest_rule_sets(t.leads, t.scoring_configs)


def rule_scoring_run(spark: SparkSession, tables_dir: str, now: Column | None = None) -> DataFrame:
    """New lead_scores table: rule rows of active leads replaced, everything else kept."""
    t = Tables(spark, tables_dir)
    rule_set = rules.latest_valid_rules(t.scoring_configs)
    score = rules.compile_rules(rule_set, rules.lead_columns())
    new = scoring.rule_score_rows(t.leads, score, run_time(now))
    return scoring.replace_by_key(t.lead_scores, new)


@dataclass
class ModelSettings:
    top_n: int
    icp: str
    model: str = DEFAULT_MODEL


def model_settings(configs: DataFrame, model: str = DEFAULT_MODEL) -> ModelSettings:
    """N and ideal-customer text of the latest config with a positive N (default 200, no text)."""
    row = (
        configs.filter(F.col("ai_top_n") > 0)
        .orderBy(F.col("updated_at").desc(), F.col("config_id").desc())
        .select("ai_top_n", "icp_description")
        .first()
    )
    if row is None:
        return ModelSettings(scoring.DEFAULT_TOP_N, "", model)
    return ModelSettings(int(row["ai_top_n"]), row["icp_description"] or "", model)


def top_leads(spark: SparkSession, tables_dir: str, n: int = scoring.DEFAULT_TOP_N) -> DataFrame:
    t = Tables(spark, tables_dir)
    return scoring.select_top_n(t.leads, t.lead_scores, n).select(
        "id", F.col("rank").cast("int").alias("rank"), "rule_score"
    )


def config_icp(configs: DataFrame, config_id: int = 1) -> DataFrame:
    return configs.filter(F.col("config_id") == config_id).select(
        F.coalesce(F.col("icp_description"), F.lit("")).alias("_icp")
    )


def input_hashes(spark: SparkSession, tables_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Input hash of every lead under config 1's ideal-customer text."""
    t = Tables(spark, tables_dir)
    leads = attach_row(t.leads, config_icp(t.scoring_configs))
    return scoring.lead_hashes(leads, F.lit(model), F.col("_icp")).select("id", "input_hash")


def cache_misses(spark: SparkSession, tables_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    t = Tables(spark, tables_dir)
    top = scoring.select_top_n(t.leads, t.lead_scores, scoring.DEFAULT_TOP_N)
    top = attach_row(top, config_icp(t.scoring_configs))
    hashed = scoring.lead_hashes(top, F.lit(model), F.col("_icp"))
    return scoring.cache_misses(hashed, t.lead_scores).select("id", F.col("rank").cast("int").alias("rank"),
                                                              "input_hash")


def parsed_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = Tables(spark, tables_dir).model_replies
    p = parse_reply(F.col("reply"))
    return r.select("reply_id", p.getField("score").alias("score"), p.getField("reason").alias("reason"),
                    p.getField("error").alias("error"))


def prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prompt text of every active lead under the model settings in force."""
    t = Tables(spark, tables_dir)
    settings = model_settings(t.scoring_configs)
    cols = {c: F.col(c) for c in LEAD_MODEL_COLUMNS}
    return active(t.leads).select(F.col("id").alias("lead_id"), build_prompt(cols, F.lit(settings.icp)).alias("prompt"))


def upsert_model_scores(spark: SparkSession, tables_dir: str, now: Column | None = None) -> DataFrame:
    """Stored model scores merged with the newest parsed reply of each lead."""
    t = Tables(spark, tables_dir)
    results = scoring.latest_replies(t.model_replies)
    merged = scoring.upsert_model_scores(t.lead_scores, results, run_time(now))
    return merged.select("lead_id", "score", "reason", "input_hash", "model", "status", "error")


@dataclass
class ModelRun:
    """What a model scoring run gives: an outcome per selected lead, and the model scores after it."""

    outcomes: DataFrame
    scores: DataFrame


def score_by_model(leads: DataFrame, scores: DataFrame, configs: DataFrame, replies: DataFrame, now: Column | None = None,
                   model: str = DEFAULT_MODEL) -> ModelRun:
    """Top-N model scoring with the reply table standing in for the model.

    Cached leads (completed with the same input hash) are skipped; the others
    take their newest reply, parsed; a missing or unparsable reply is a failure
    stored with its message and does not touch the rest. ``unit`` numbers the groups of 25 leads that
    would go to the model together.
    """
    settings = model_settings(configs, model)
    top = scoring.select_top_n(leads, scores, settings.top_n)
    hashed = scoring.lead_hashes(top, F.lit(settings.model), F.lit(settings.icp))
    misses = scoring.cache_misses(hashed, scores).select(F.col("id").alias("lead_id"), "input_hash", "rank")
    sent = misses.withColumn("unit", F.floor((F.row_number().over(Window.orderBy("rank")) - 1) / scoring.UNIT_SIZE))
    newest = scoring.latest_replies(replies).select("lead_id", "score", "reason", "error")
    results = sent.join(newest, "lead_id", "left").select(
        "lead_id", "score", "reason",
        F.coalesce(F.col("error"), F.when(F.col("score").isNull(), F.lit("no reply from the model"))).alias("error"),
        "input_hash", F.lit(settings.model).alias("model"), "unit")
    merged = scoring.upsert_model_scores(scores, results, run_time(now))
    outcome = F.when(F.col("_sent").isNull(), "cached").when(F.col("_err").isNotNull(), "failed").otherwise("scored")
    outcomes = top.select(F.col("id").alias("lead_id")).join(
        results.select("lead_id", F.col("error").alias("_err"), F.lit(True).alias("_sent"), "unit"), "lead_id", "left").join(
        merged.select("lead_id", "score", "status"), "lead_id", "left").select(
        "lead_id", outcome.alias("outcome"), "score", "status", "unit")
    return ModelRun(outcomes, merged)


def model_scoring_run(spark: SparkSession, tables_dir: str, now: Column | None = None,
                      model: str = DEFAULT_MODEL) -> DataFrame:
    """One row per selected lead with its outcome and the score and status of its model row after the upsert."""
    t = Tables(spark, tables_dir)
    return score_by_model(t.leads, t.lead_scores, t.scoring_configs, t.model_replies, now, model).outcomes.drop("unit")


def count_outcomes(outcomes: DataFrame) -> DataFrame:
    """Leads scored, cached and failed in a model scoring run, as one row."""
    return outcomes.agg(*[F.count_if(F.col("outcome") == x).alias(x) for x in ("scored", "cached", "failed")])


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_outcomes(model_scoring_run(spark, tables_dir))


def score_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.score_status(Tables(spark, tables_dir).lead_scores)


def score_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return scoring.score_divergence(t.leads, t.lead_scores)


def leads_with_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return with_scores(active(t.leads).select("id"), t.lead_scores).select(
        "id", "rule_score", "ai_score", "ai_reason", "ai_status"
    )


def score_quantiles(spark: SparkSession, tables_dir: str,
                    probabilities: tuple[float, ...] = (0.25, 0.5, 0.75, 0.9, 0.99),
                    accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of completed rule scores (rank error about 1/accuracy of n)."""
    s = Tables(spark, tables_dir).lead_scores.dropDuplicates()
    s = s.filter((F.col("kind") == "rule") & (F.col("status") == "completed") & F.col("score").isNotNull())
    q = s.agg(F.percentile_approx("score", list(probabilities), accuracy).alias("_q"))
    return q.select(
        F.posexplode(F.arrays_zip(F.array(*[F.lit(p) for p in probabilities]).alias("p"), F.col("_q").alias("v")))
    ).select(F.col("col.p").cast("double").alias("p"), F.col("col.v").cast("int").alias("value"))


def keyword_fit_scorer(icp: str):
    """An offline fit scorer: share of the ideal-customer keywords found in the lead's prompt fields.

    Stands in for a hosted language model where none is reachable; any callable
    with the same frame-in, frame-out shape can replace it.
    """
    import re
    import unicodedata

    import pandas as pd

    def fold(text: str) -> str:
        t = unicodedata.normalize("NFD", text or "")
        t = "".join(ch for ch in t if not 0x300 <= ord(ch) <= 0x36F).replace("đ", "d").replace("Đ", "D")
        return t.lower()

    words = {w for w in re.findall(r"[a-z0-9]+", fold(icp)) if len(w) > 2}

    def score(unit: pd.DataFrame) -> pd.DataFrame:
        lead_part = unit["prompt"].map(lambda p: fold(p.split("Lead:", 1)[-1]))
        hits = lead_part.map(lambda t: sorted(w for w in words if w in set(re.findall(r"[a-z0-9]+", t))))
        pts = hits.map(lambda h: round(100 * len(h) / len(words)) if words else 0)
        reason = hits.map(lambda h: ("matches: " + ", ".join(h))[:240] if h else "no profile keyword matched")
        return pd.DataFrame({"lead_id": unit["lead_id"], "score": pts, "reason": reason})

    return score


def model_fit_scores(spark: SparkSession, tables_dir: str, scorer=None) -> DataFrame:
    """Fit score of the top-N leads from a model given the ideal-customer text, 25 leads per call.

    ``scorer`` is the model client (frame of lead_id and prompt in, lead_id,
    score and reason out); by default an offline keyword scorer. Failures are
    kept per lead with their message.
    """
    t = Tables(spark, tables_dir)
    settings = model_settings(t.scoring_configs)
    top = scoring.select_top_n(t.leads, t.lead_scores, settings.top_n)
    cols = {c: F.col(c) for c in LEAD_MODEL_COLUMNS}
    p = top.select(F.col("id").alias("lead_id"), build_prompt(cols, F.lit(settings.icp)).alias("prompt"))
    fn = scorer or keyword_fit_scorer(settings.icp)
    return scoring.score_with_model(p, fn, scoring.UNIT_SIZE, total=settings.top_n)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_LATEST_SCORES = """
latest AS (SELECT lead_id, kind, arg_max(score, (updated_at, score)) AS score,
                  arg_max(reason, (updated_at, score)) AS reason, arg_max(status, (updated_at, score)) AS status,
                  arg_max(input_hash, (updated_at, score)) AS input_hash
           FROM lead_scores GROUP BY lead_id, kind)"""

SCORE_STATUS_SQL = """
WITH s AS (SELECT DISTINCT * FROM lead_scores)
SELECT count(*) FILTER (WHERE kind = 'rule' AND status = 'completed') AS rule_completed,
       count(*) FILTER (WHERE kind = 'ai' AND status = 'completed') AS ai_completed,
       count(*) FILTER (WHERE kind = 'ai' AND status = 'pending') AS ai_pending,
       count(*) FILTER (WHERE kind = 'ai' AND status = 'failed') AS ai_failed
FROM s
"""

LEADS_WITH_SCORES_SQL = f"""
WITH {_LATEST_SCORES}
SELECT l.id, r.score AS rule_score, a.score AS ai_score, a.reason AS ai_reason, a.status AS ai_status
FROM leads l
LEFT JOIN latest r ON r.lead_id = l.id AND r.kind = 'rule'
LEFT JOIN latest a ON a.lead_id = l.id AND a.kind = 'ai'
WHERE l.archived_at IS NULL
"""

SCORE_DIVERGENCE_SQL = f"""
WITH {_LATEST_SCORES}
SELECT r.lead_id, r.score AS rule_score, a.score AS ai_score, a.score - r.score AS diff,
       CASE WHEN a.score - r.score > 0 THEN 'ai_higher' ELSE 'rule_higher' END AS direction
FROM latest r JOIN latest a ON a.lead_id = r.lead_id AND a.kind = 'ai' AND r.kind = 'rule'
WHERE r.score IS NOT NULL AND a.score IS NOT NULL AND abs(a.score - r.score) >= 20
  AND r.lead_id IN (SELECT id FROM leads WHERE archived_at IS NULL)
"""

TOP_LEADS_SQL = f"""
WITH {_LATEST_SCORES}
SELECT l.id, CAST(row_number() OVER (ORDER BY r.score DESC NULLS LAST, l.created_at DESC NULLS LAST, l.id) AS INTEGER)
         AS rank, r.score AS rule_score
FROM leads l LEFT JOIN latest r ON r.lead_id = l.id AND r.kind = 'rule'
WHERE l.archived_at IS NULL
ORDER BY r.score DESC NULLS LAST, l.created_at DESC NULLS LAST, l.id LIMIT 200
"""

_CANONICAL = f"""json_object('fullName', full_name, 'title', title, 'companyName', company_name,
    'industry', industry, 'companySize', company_size, 'emailDomainType', {sp.domain_type('email')},
    'phoneValid', {sp.phone_valid('phone')})"""

INPUT_HASH_SQL = f"""
WITH icp AS (SELECT coalesce(icp_description, '') AS icp FROM scoring_configs WHERE config_id = 1)
SELECT id, sha256(CAST({_CANONICAL} AS VARCHAR) || 'v1' || 'scorer-small-1' || coalesce((SELECT icp FROM icp), ''))
  AS input_hash
FROM leads
"""

CACHE_MISSES_SQL = f"""
WITH {_LATEST_SCORES},
top AS ({TOP_LEADS_SQL}),
h AS ({INPUT_HASH_SQL})
SELECT t.id, t.rank, h.input_hash FROM top t JOIN h USING (id)
WHERE NOT EXISTS (SELECT 1 FROM latest s WHERE s.lead_id = t.id AND s.kind = 'ai' AND s.status = 'completed'
                  AND s.input_hash = h.input_hash)
"""

_BLOCK = ("list_filter(CAST(json_extract(reply, '$.content') AS JSON[]), lambda b: "
          "json_type(b, '$.type') = 'VARCHAR' AND json_extract_string(b, '$.type') = 'tool_use' AND "
          "json_type(b, '$.name') = 'VARCHAR' AND json_extract_string(b, '$.name') = 'submit_lead_score')[1]")

PARSED_REPLIES_SQL = f"""
WITH r AS (SELECT reply_id, CASE WHEN json_valid(reply) THEN reply END AS reply, reply AS text FROM model_replies),
b AS (SELECT reply_id, reply, text,
        CASE WHEN reply IS NOT NULL AND json_type(reply, '$.content') = 'ARRAY' THEN {_BLOCK} END AS block
      FROM r),
v AS (SELECT reply_id, reply, text, block, json_type(block, '$.input.score') AS st,
             json_type(block, '$.input.reason') AS rt FROM b),
e AS (SELECT *, CASE WHEN reply IS NULL THEN 'reply is not valid JSON'
                     WHEN json_type(reply, '$.content') IS DISTINCT FROM 'ARRAY' THEN 'reply has no content array'
                     WHEN block IS NULL THEN 'reply has no submit_lead_score tool block'
                     WHEN st IS NULL OR st NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN 'score is not a number'
                     WHEN rt IS NULL OR rt <> 'VARCHAR' THEN 'reason is not a string' END AS error FROM v)
SELECT reply_id,
  CASE WHEN error IS NULL THEN CAST(least(100, greatest(0, floor(CAST(json_extract(block, '$.input.score') AS DOUBLE)
    + 0.5))) AS INTEGER) END AS score,
  CASE WHEN error IS NULL THEN left({sp.trim("json_extract_string(block, '$.input.reason')")}, 240) END AS reason,
  error
FROM e
"""


def rule_score_histogram(spark: SparkSession, tables_dir: str, width: int = 10) -> DataFrame:
    """Active leads per rule-score bucket (``width`` points wide), to choose a model cutoff.

    Scores are the latest rule score per lead; unscored leads form their own
    bucket (null). Bucket b holds scores in [b, b + width).
    """
    t = Tables(spark, tables_dir)
    side = with_scores(active(t.leads).select("id"), t.lead_scores)
    bucket = (F.floor(F.col("rule_score") / width) * width).cast("int")
    return side.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("leads"))


RULE_SCORE_HISTOGRAM_SQL = f"""
WITH {_LATEST_SCORES}
SELECT CAST(floor(r.score / 10) * 10 AS INTEGER) AS bucket, count(*) AS leads
FROM leads l LEFT JOIN latest r ON r.lead_id = l.id AND r.kind = 'rule'
WHERE l.archived_at IS NULL
GROUP BY 1
"""
