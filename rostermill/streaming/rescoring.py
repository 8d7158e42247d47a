"""Rescoring leads with another model whose replies arrive as a stream.

State layout, all Parquet and only ever added to:

    <state>/requested/v=<n>/    the leads to rescore as they stood when replies were asked for
    <state>/settled/            a row per lead and micro-batch: what its replies amount to so far
    <state>/lead_scores/v=<n>/  score table after each run
    <state>/audit/              audit rows

Replies may arrive in any order and more than once. Each lead has state of a
fixed size in the stream's checkpoint: its latest reply and its latest usable one, by
the time at which the model gave them. That is all that applying them one after another in
that order would leave. A micro-batch that is repeated after a failure gives the same rows
under the same number, and readers take a lead's row with the highest number.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from rostermill.functions.hashing import uuid_from_text
from rostermill.functions.model_io import parse_model_output
from rostermill.operators import scoring
from rostermill.operators.audit import audit_rows
from rostermill.operators.listing import active
from rostermill.plans.common import attach_row, run_time
from rostermill.plans.jobs import append_new
from rostermill.streaming.ingest import file_stream, run_stream
from rostermill.versions import latest_version, next_version

SETTLED_SCHEMA = ("lead_id string, replies long, at long, reply_id string, error string, good_at long, good_id string, "
                  "score int, reason string")
_STATE = "replies long, at long, reply_id string, error string, good_at long, good_id string, score int, reason string"


def request_rescoring(leads: DataFrame, scores: DataFrame, icp: DataFrame, model: str) -> DataFrame:
    """Active leads with a model score, each ``pending`` unless that score still holds under ``model``.

    Returns (lead_id, cached, score, reason, input_hash, model, scored_at): score and reason are
    the stored ones, which stay until a usable reply replaces them. ``icp`` holds the ideal-customer text in one row.
    """
    stored = scoring.distinct_scores(scores.filter("kind = 'ai'")).select(
        F.col("lead_id").alias("id"), "score", "reason", "status", "scored_at", F.col("input_hash").alias("_hash"))
    hashed = scoring.lead_hashes(attach_row(active(leads), icp), F.lit(model), F.col("_icp"))
    held = (F.col("status") == "completed") & (F.col("_hash") == F.col("input_hash"))
    return hashed.select("id", "input_hash").join(stored, "id").select(
        F.col("id").alias("lead_id"), F.coalesce(held, F.lit(False)).alias("cached"), "score", "reason", "input_hash",
        F.lit(model).alias("model"), "scored_at")


def settle(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take a lead's new replies into its state, whatever their order, and give the state as a row."""
    replies, *last = state.get if state.exists else (0, -1, "", None, -1, "", None, None)
    latest, good = tuple(last[:3]), tuple(last[3:])
    for chunk in chunks:
        for at, reply_id, score, reason, error in zip(*(chunk[c] for c in ("at", "reply_id", "score", "reason", "error"))):
            replies += 1
            failed = isinstance(error, str)
            latest = max(latest, (at, reply_id, error if failed else None), key=lambda r: r[:2])
            if not failed:
                good = max(good, (at, reply_id, int(score), reason), key=lambda r: r[:2])
    state.update((replies, *latest, *good))
    yield pd.DataFrame([(*key, replies, *latest, *good)], columns=[f.split()[0] for f in SETTLED_SCHEMA.split(", ")])


def settled_replies(replies: DataFrame, requested: DataFrame) -> DataFrame:
    """Stream of what each lead's replies amount to; only replies of the model asked to leads that wait for one count."""
    waiting = requested.filter("not cached").select("lead_id", "model")
    parsed = replies.select(
        "reply_id", "lead_id", "model", F.unix_micros("received_at").alias("at"), parse_model_output(F.col("reply")).alias("_p")
    ).select("reply_id", "lead_id", "model", "at", "_p.*")
    return (parsed.join(waiting, ["lead_id", "model"], "left_semi").dropDuplicates(["reply_id"]).groupBy("lead_id")
            .applyInPandasWithState(settle, SETTLED_SCHEMA, _STATE, "append", GroupStateTimeout.NoTimeout))


def rescored(requested: DataFrame, settled: DataFrame) -> DataFrame:
    """State of every requested lead after the replies so far.

    A lead is ``pending`` until a reply comes, then ``completed`` or ``failed`` as its latest one says. Score and reason are
    those of the latest usable reply, else the stored ones.
    """
    last = settled.groupBy("lead_id").agg(F.max_by(F.struct(
        "replies", "at", "error", F.col("score").alias("new_score"), F.col("reason").alias("new_reason"),
        (F.col("good_at") >= 0).alias("good"), "good_at"), "epoch").alias("_s")).select("lead_id", "_s.*")
    status = F.when(F.col("cached"), "completed").when(F.col("replies").isNull(), "pending").when(
        F.col("error").isNotNull(), "failed").otherwise("completed")
    pick = lambda new, old: F.when(F.coalesce("good", F.lit(False)), F.col(new)).otherwise(F.col(old)).alias(old)
    return requested.join(last, "lead_id", "left").select(
        "lead_id", status.alias("status"), pick("new_score", "score"), pick("new_reason", "reason"),
        F.coalesce("replies", F.lit(0)).cast("long").alias("replies"), "error", "cached", "input_hash", "model",
        F.when(F.coalesce("good", F.lit(False)), F.timestamp_micros("good_at")).otherwise(F.col("scored_at")).alias("scored_at"))


def stream_model_rescoring(spark: SparkSession, source: str, leads: DataFrame, scores: DataFrame, icp: DataFrame,
                           model: str, state_dir: str, now: Column | None = None, max_files: int | None = None) -> DataFrame:
    """Ask for new scores, apply all replies that have arrived in ``source``, and write the score table.

    The request is stored before any reply is read. A later call with the same folder goes on with that request and
    with the replies not read yet. Rule scores are never touched. Returns
    (lead_id, status, score, reason, replies, error), a row per lead asked for.
    """
    ts = run_time(now)
    path = f"{state_dir}/requested"
    if not latest_version(spark, path):
        request_rescoring(leads, scores, icp, model).write.parquet(f"{path}/v={next_version(spark, path)}")
    requested = spark.read.parquet(f"{path}/v={latest_version(spark, path)}")
    settled_dir = f"{state_dir}/settled"

    def write(batch: DataFrame, epoch: int) -> None:
        batch.withColumn("epoch", F.lit(epoch).cast("long")).write.mode("append").parquet(settled_dir)

    replies = file_stream(spark, source, spark.read.parquet(source).schema, max_files)
    run_stream(settled_replies(replies, requested), write, f"{state_dir}/checkpoint")
    # the stream writes a micro-batch at least once, though it may be empty
    settled = spark.read.schema(StructType.fromDDL(SETTLED_SCHEMA + ", epoch long")).parquet(settled_dir)
    result = rescored(requested, settled)

    scores_dir = f"{state_dir}/lead_scores"
    rows = result.filter("not cached").select(
        "lead_id", F.lit("ai").alias("kind"), "score", "reason", "input_hash", "model", "status", "error", "scored_at",
        ts.alias("updated_at"))
    version = next_version(spark, scores_dir)
    scoring.replace_by_key(scores, rows).write.parquet(f"{scores_dir}/v={version}")
    counts = result.agg(*[F.count_if(c).alias(n) for n, c in (
        ("scored", (F.col("status") == "completed") & ~F.col("cached")), ("cached", F.col("cached")),
        ("failed", F.col("status") == "failed"))])
    event = audit_rows(counts, "scoring", "scored", "scoring.ai_scored", F.struct("scored", "cached", "failed"), ts).withColumn(
        "entity_id", F.lit(model)).withColumn("audit_id", uuid_from_text(F.concat_ws(":", "action", "entity_id", "payload")))
    append_new(spark, event, f"{state_dir}/audit", ["audit_id"])
    return result.select("lead_id", "status", "score", "reason", "replies", "error")
