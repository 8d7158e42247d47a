"""Score storage and the model scoring path.

Scores live in one table keyed by (lead_id, kind) with kind 'rule' or 'ai';
they are never blended. Updates replace rows by key (anti-join + union), so a
run can be repeated without duplicating rows.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rostermill.functions.model_io import DEFAULT_MODEL, input_hash, parse_model_output
from rostermill.operators.listing import active, latest_score_rows
from rostermill.operators.rules import compile_rules, lead_columns, valid_configs

SCORE_COLUMNS = (
    "lead_id", "kind", "score", "reason", "input_hash", "model", "status", "error", "scored_at", "updated_at",
)
DEFAULT_TOP_N = 200
UNIT_SIZE = 25


def distinct_scores(scores: DataFrame) -> DataFrame:
    """One row per (lead_id, kind): the latest, as the listing reads them."""
    return latest_score_rows(scores).select(*SCORE_COLUMNS)


def rule_score_rows(leads: DataFrame, score: Column, now: Column) -> DataFrame:
    """A completed kind='rule' row for every active lead."""
    return active(leads).select(
        F.col("id").alias("lead_id"),
        F.lit("rule").alias("kind"),
        score.alias("score"),
        F.lit(None).cast("string").alias("reason"),
        F.lit(None).cast("string").alias("input_hash"),
        F.lit(None).cast("string").alias("model"),
        F.lit("completed").alias("status"),
        F.lit(None).cast("string").alias("error"),
        now.alias("scored_at"),
        now.alias("updated_at"),
    )


def replace_by_key(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows of ``new`` replace rows of ``old`` with the same (lead_id, kind)."""
    keep = distinct_scores(old).join(new.select("lead_id", "kind"), ["lead_id", "kind"], "left_anti")
    return keep.select(*SCORE_COLUMNS).unionByName(new.select(*SCORE_COLUMNS))


def select_top_n(leads: DataFrame, scores: DataFrame, n: int = DEFAULT_TOP_N, cap: int | None = None) -> DataFrame:
    """The N active leads with the highest rule score; unscored last, newest first, then id.

    Planned as a top-k (TakeOrderedAndProject): no global sort of the leads.
    """
    limit = min(n, cap) if cap is not None else n
    rule = latest_score_rows(scores.filter(F.col("kind") == "rule"), ("score",)).select(
        F.col("lead_id").alias("id"), F.col("score").alias("rule_score")
    )
    order = [F.col("rule_score").desc_nulls_last(), F.col("created_at").desc_nulls_last(), F.col("id").asc()]
    top = active(leads).join(rule, "id", "left").orderBy(*order).limit(limit)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def lead_hashes(leads: DataFrame, model: Column, icp: Column) -> DataFrame:
    cols = {c: F.col(c) for c in ("full_name", "title", "company_name", "industry", "company_size", "email", "phone")}
    return leads.withColumn("input_hash", input_hash(cols, model, icp))


def cache_misses(selected: DataFrame, scores: DataFrame) -> DataFrame:
    """Selected leads without a completed model score of the same input hash."""
    done = latest_score_rows(scores.filter(F.col("kind") == "ai"), ("status", "input_hash")).filter(
        F.col("status") == "completed").select(
        F.col("lead_id").alias("id"), "input_hash"
    )
    return selected.join(done, ["id", "input_hash"], "left_anti")


def latest_replies(replies: DataFrame) -> DataFrame:
    """Newest reply per lead (received_at, then reply_id), parsed."""
    best = replies.groupBy("lead_id").agg(
        F.max_by(F.struct("reply_id", "reply", "model", "input_hash"), F.struct("received_at", "reply_id")).alias("_r")
    )
    return best.select("lead_id", "_r.*").withColumn("_p", parse_model_output(F.col("reply"))).select(
        "lead_id", "reply_id", "model", "input_hash",
        F.col("_p.score").alias("score"), F.col("_p.reason").alias("reason"), F.col("_p.error").alias("error"),
    )


def upsert_model_scores(old: DataFrame, results: DataFrame, now: Column) -> DataFrame:
    """Merge model results (lead_id, score, reason, error, input_hash, model) into stored 'ai' rows.

    completed (no error) replaces score, reason, hash and model and clears the
    error; failed keeps the old score, reason and scored time and records the
    new hash, model and error; leads without a result keep their row.
    """
    o = distinct_scores(old).filter(F.col("kind") == "ai").alias("o")
    n = results.alias("n")
    j = o.join(n, F.col("o.lead_id") == F.col("n.lead_id"), "full_outer")
    has_new = F.col("n.lead_id").isNotNull()
    ok = has_new & F.col("n.error").isNull()
    failed = has_new & F.col("n.error").isNotNull()

    def pick(new_c: Column, old_c: Column) -> Column:
        return F.when(has_new, new_c).otherwise(old_c)

    return j.select(
        F.coalesce(F.col("o.lead_id"), F.col("n.lead_id")).alias("lead_id"),
        F.lit("ai").alias("kind"),
        F.when(ok, F.col("n.score")).otherwise(F.col("o.score")).alias("score"),
        F.when(ok, F.col("n.reason")).otherwise(F.col("o.reason")).alias("reason"),
        pick(F.col("n.input_hash"), F.col("o.input_hash")).alias("input_hash"),
        pick(F.col("n.model"), F.col("o.model")).alias("model"),
        F.when(ok, F.lit("completed")).when(failed, F.lit("failed")).otherwise(F.col("o.status")).alias("status"),
        F.when(ok, F.lit(None).cast("string")).when(failed, F.col("n.error")).otherwise(F.col("o.error")).alias("error"),
        F.when(ok, now).otherwise(F.col("o.scored_at")).alias("scored_at"),
        F.when(has_new, now).otherwise(F.col("o.updated_at")).alias("updated_at"),
    )


def score_status(scores: DataFrame) -> DataFrame:
    """Rule scores completed; model scores completed, pending and failed (archived leads included)."""
    s = scores.dropDuplicates()
    rule = F.col("kind") == "rule"
    ai = F.col("kind") == "ai"
    return s.agg(
        F.count_if(rule & (F.col("status") == "completed")).alias("rule_completed"),
        F.count_if(ai & (F.col("status") == "completed")).alias("ai_completed"),
        F.count_if(ai & (F.col("status") == "pending")).alias("ai_pending"),
        F.count_if(ai & (F.col("status") == "failed")).alias("ai_failed"),
    )


def score_divergence(leads: DataFrame, scores: DataFrame, threshold: int = 20) -> DataFrame:
    """Active leads whose model and rule scores differ by ``threshold`` or more, with the direction."""
    s = latest_score_rows(scores, ("score",)).filter(F.col("score").isNotNull())
    side = s.groupBy("lead_id").agg(
        F.max(F.when(F.col("kind") == "rule", F.col("score"))).alias("rule_score"),
        F.max(F.when(F.col("kind") == "ai", F.col("score"))).alias("ai_score"),
    ).filter(F.col("rule_score").isNotNull() & F.col("ai_score").isNotNull())
    a = active(leads).select(F.col("id").alias("lead_id"))
    diff = F.col("ai_score") - F.col("rule_score")
    return (
        side.join(a, "lead_id", "left_semi")
        .withColumn("diff", diff)
        .filter(F.abs(F.col("diff")) >= threshold)
        .withColumn("direction", F.when(F.col("diff") > 0, "ai_higher").otherwise("rule_higher"))
        .select("lead_id", "rule_score", "ai_score", "diff", "direction")
    )


def backtest_rule_sets(leads: DataFrame, configs: DataFrame) -> DataFrame:
    """How well each valid rule set of ``configs`` tells won leads from lost ones.

    ``separation`` is the share of all pairs of a won and a lost lead in which the won one scores
    higher, ties counting half. No pair is formed: leads are counted by score, and a won lead is compared
    with the number of lost ones below its score. All sets are scored in one pass over the leads.
    Returns (config_id, won_leads, lost_leads, avg_won, avg_lost, separation), averages and
    separation being null without leads to compare.
    """
    sets = valid_configs(configs).select("config_id", "rules").collect()
    listed = configs.sparkSession.createDataFrame([(r.config_id,) for r in sets], "config_id int")
    if not sets:
        return listed.select("config_id", *[F.lit(None).cast(kind).alias(name) for name, kind in (
            ("won_leads", "long"), ("lost_leads", "long"), ("avg_won", "double"), ("avg_lost", "double"), ("separation", "double"))])
    each = F.explode(F.array(*[F.struct(F.lit(r.config_id).alias("config_id"), compile_rules(
        json.loads(r.rules), lead_columns()).alias("score")) for r in sets]))
    by_score = (
        active(leads).filter(F.col("status").isin("won", "lost")).select((F.col("status") == "won").alias("_won"), each.alias("_s"))
        .groupBy("_s.config_id", "_s.score").agg(F.count_if("_won").alias("won"), F.count_if(~F.col("_won")).alias("lost"))
    )
    below = F.coalesce(F.sum("lost").over(Window.partitionBy("config_id").orderBy("score").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    whole = lambda c: c.cast("decimal(18,0)")  # products of two counts may exceed a long
    counted = by_score.withColumn("_ahead", whole(F.col("won")) * whole(2 * below + F.col("lost"))).groupBy("config_id").agg(
        F.sum("won").alias("won_leads"), F.sum("lost").alias("lost_leads"),
        F.try_divide(F.sum(F.col("won") * F.col("score")), F.sum("won")).alias("avg_won"),
        F.try_divide(F.sum(F.col("lost") * F.col("score")), F.sum("lost")).alias("avg_lost"), F.sum("_ahead").alias("_ahead"))
    pairs = 2.0 * F.col("won_leads") * F.col("lost_leads")
    return listed.join(counted, "config_id", "left").select(
        "config_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("won_leads", "lost_leads")], "avg_won", "avg_lost",
        F.when(pairs > 0, F.col("_ahead").cast("double") / pairs).alias("separation"))


def changed_leads(leads: DataFrame, scores: DataFrame) -> DataFrame:
    """Ids of active leads without a completed rule score at least as new as their last change."""
    done = distinct_scores(scores.filter("kind = 'rule'")).filter("status = 'completed'").select(
        F.col("lead_id").alias("id"), F.col("scored_at").alias("_scored"))
    return active(leads).join(done, "id", "left").filter(
        ~F.coalesce(F.col("_scored") >= F.col("updated_at"), F.lit(False))).select("id")


# ---------------------------------------------------------------- external scorer


Scorer = Callable[[pd.DataFrame], pd.DataFrame]
"""A model client: takes a pandas frame with lead_id and prompt, returns lead_id, score, reason.

It may raise for a whole unit or return an ``error`` column per row; either way
the failure is stored per lead and the other units go on.
"""

MODEL_RESULT_SCHEMA = "lead_id string, score int, reason string, error string"


def score_with_model(prompts: DataFrame, scorer: Scorer, unit_size: int = UNIT_SIZE,
                     total: int | None = None) -> DataFrame:
    """Call ``scorer`` on units of ``unit_size`` leads, in parallel tasks, one failure not stopping the rest.

    ``prompts`` has lead_id and prompt. The frame is spread over
    ceil(total / unit_size) partitions; inside each task the rows are scored
    ``unit_size`` at a time.
    """
    n = total if total is not None else prompts.count()
    parts = max(1, math.ceil(n / unit_size))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for start in range(0, len(pdf), unit_size):
                unit = pdf.iloc[start:start + unit_size]
                try:
                    out = scorer(unit[["lead_id", "prompt"]].copy())
                    if "error" not in out.columns:
                        out["error"] = None
                except Exception as exc:  # one unit's failure is recorded, the rest continue
                    out = pd.DataFrame({"lead_id": unit["lead_id"], "score": None, "reason": None,
                                        "error": f"{type(exc).__name__}: {exc}"})
                out["score"] = pd.to_numeric(out["score"], errors="coerce").round().astype("Int32")
                yield out[["lead_id", "score", "reason", "error"]]

    return prompts.select("lead_id", "prompt").repartition(parts, "lead_id").mapInPandas(run, MODEL_RESULT_SCHEMA)


def default_model() -> str:
    return DEFAULT_MODEL
