"""Jobs that write what they did to a state folder, audit it, and return what was written.

    <state>/<table>/v=<n>/   snapshots of leads, lead_sources, dedupe_pairs and lead_scores, and the results of each run
    <state>/audit/           audit rows of all of them

Each function takes (spark, tables_dir) and, where several runs share one, a state folder.
"""

from __future__ import annotations

from types import SimpleNamespace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rostermill.functions.hashing import uuid_from_text
from rostermill.operators import review, scoring
from rostermill.operators.audit import audit_rows
from rostermill.operators.exporting import write_csv
from rostermill.operators.withdrawal import supplied_leads
from rostermill.plans.common import run_time
from rostermill.plans.dedupe import auto_resolve_pairs
from rostermill.plans.files import run_folder
from rostermill.plans.imports import IMPORT_OUTPUT_COLUMNS, rejected_rows
from rostermill.plans.jobs import COUNTERS, append_new, current_leads, import_people_job, run_import
from rostermill.plans.leads import export_csv_lines
from rostermill.plans.scoring import count_outcomes, score_by_model
from rostermill.tables import Tables
from rostermill.versions import latest_version, next_version


def written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the next version below ``path`` and read it back."""
    version = next_version(df.sparkSession, path)
    df.write.parquet(f"{path}/v={version}")
    return df.sparkSession.read.parquet(f"{path}/v={version}")


def append_audit(rows: DataFrame, state_dir: str) -> None:
    """Append audit rows that are not there yet; an event is known by all of its content."""
    event = rows.withColumn("audit_id", uuid_from_text(F.concat_ws(":", "action", "entity_id", "payload", "created_at")))
    append_new(rows.sparkSession, event, f"{state_dir}/audit", ["audit_id"])


def change_statuses(spark: SparkSession, tables_dir: str, state_dir: str | None = None, now: Column | None = None) -> DataFrame:
    """Apply the requested status changes: new leads snapshot, an audit row per change, rejected requests apart."""
    t, state = Tables(spark, tables_dir), state_dir or run_folder(spark, "status-state")
    r = review.apply_status_changes(t.review_actions, t.leads, run_time(now))
    outcomes = written(r.outcomes, f"{state}/status_requests")
    written(outcomes.filter("outcome in ('invalid_status', 'not_found')"), f"{state}/rejected_requests")
    written(r.leads, f"{state}/leads")
    append_audit(r.audit, state)
    return outcomes.select("action_id", "lead_id", "outcome", "status_after")


def apply_reviews(spark: SparkSession, tables_dir: str, state_dir: str | None = None, now: Column | None = None) -> DataFrame:
    """Apply the reviewers' decisions: snapshots of pairs, leads and provenance, and audit rows; returns the pairs."""
    t, state = Tables(spark, tables_dir), state_dir or run_folder(spark, "review-state")
    r = review.apply_pair_decisions(t.review_actions, t.dedupe_pairs, t.leads, t.lead_sources, run_time(now))
    written(r.leads, f"{state}/leads")
    written(r.sources, f"{state}/lead_sources")
    append_audit(r.audit, state)
    return written(r.pairs, f"{state}/dedupe_pairs")


def log_reviews(spark: SparkSession, tables_dir: str, state_dir: str | None = None, now: Column | None = None) -> DataFrame:
    """Log what every accepted decision did, and record rejected requests with their reason; returns the events."""
    t, state, ts = Tables(spark, tables_dir), state_dir or run_folder(spark, "review-state"), run_time(now)
    checked = written(review.settled_requests(t.review_actions, t.dedupe_pairs), f"{state}/checked_requests")
    written(checked.filter("reason is not null").select("action_id", "pair_id", "reason"), f"{state}/rejected_requests")
    events = written(review.review_events(checked, t.dedupe_pairs), f"{state}/review_events")
    rows = events.select(*[c for c in events.columns if c != "action_id"], F.struct("action_id", "event_no", "role", "resolved_pair_ids").alias("_p"))
    append_audit(rows.select("entity", "entity_id", "action", F.to_json("_p").alias("payload"), ts.alias("created_at")), state)
    return events


def settle_open_pairs(spark: SparkSession, tables_dir: str, state_dir: str | None = None, now: Column | None = None) -> DataFrame:
    """Pairs settled because a merge archived one of their leads, with an audit row per merge that lists them."""
    state, ts = state_dir or run_folder(spark, "review-state"), run_time(now)
    settled = written(auto_resolve_pairs(spark, tables_dir), f"{state}/settled_pairs")
    listed = settled.groupBy("resolved_by").agg(F.sort_array(F.collect_list("id")).alias("pairIds"))
    append_audit(audit_rows(listed, "review_action", "resolved_by", "dedupe.auto_not_duplicate", F.struct("pairIds"), ts), state)
    return settled


def import_people(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Import the person records as batches of their own; the leads snapshot that this wrote."""
    state = state_dir or run_folder(spark, "people-state")
    import_people_job(spark, tables_dir, state)
    return current_leads(spark, tables_dir, state).select(*IMPORT_OUTPUT_COLUMNS)


def write_rejects(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Invalid staged rows with their reason, written as a table to correct and import again."""
    return written(rejected_rows(spark, tables_dir), f"{state_dir or run_folder(spark, 'rejects-state')}/rejects")


def close_batches(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Run the import and return how it closed each batch, with its counters."""
    state = state_dir or run_folder(spark, "import-state")
    run_import(spark, tables_dir, state)
    return spark.read.parquet(f"{state}/batches/v={latest_version(spark, f'{state}/batches')}").select(
        F.col("id").alias("batch_id"), "status", "total_rows", "valid_rows", "error_rows", "inserted_leads", "updated_leads")


def export_leads(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Write the lead list as CSV part files in global order; returns its lines."""
    state = state_dir or run_folder(spark, "export")
    lines = written(export_csv_lines(spark, tables_dir), f"{state}/lines")
    write_csv(lines, f"{state}/csv/v={next_version(spark, f'{state}/csv')}")
    return lines


def run_model_scoring(spark: SparkSession, tables: Tables | SimpleNamespace, state_dir: str, now: Column | None = None) -> DataFrame:
    """Score the best leads by the model; writes the score table and audits the counts. Returns the outcomes."""
    ts = run_time(now)
    r = score_by_model(tables.leads, tables.lead_scores, tables.scoring_configs, tables.model_replies, now)
    outcomes = written(r.outcomes, f"{state_dir}/model_runs")
    written(scoring.replace_by_key(tables.lead_scores, r.scores), f"{state_dir}/lead_scores")
    append_audit(audit_rows(count_outcomes(outcomes), "scoring", "scored", "scoring.ai_scored", F.struct("scored", "cached", "failed"),
                            ts).withColumn("entity_id", F.lit(f"model_runs/v={latest_version(spark, f'{state_dir}/model_runs')}")), state_dir)
    return outcomes


def model_scores(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Outcome, score and status of every lead that the model was asked for."""
    state = state_dir or run_folder(spark, "scoring-state")
    return run_model_scoring(spark, Tables(spark, tables_dir), state).select("lead_id", "outcome", "score", "status")


def read_import_log(spark: SparkSession, state_dir: str) -> DataFrame:
    """What the import left in the audit table: a row per batch and action.

    Counts stand on completed batches only, messages on failed ones. What several tries of a batch repeat shows once, as
    last recorded.
    """
    events = spark.read.parquet(f"{state_dir}/audit").filter("entity = 'import_batch'")
    last = events.groupBy(F.col("entity_id").alias("batch_id"), "action").agg(F.max_by("payload", "created_at").alias("payload"))
    fields = (*COUNTERS, "error")
    payload = F.from_json("payload", ", ".join(f"{c} {'string' if c == 'error' else 'long'}" for c in fields))
    return last.withColumn("payload", payload).select("batch_id", "action", *(F.col("payload")[c].alias(c) for c in fields))


def log_import(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Import all open batches and return the audit log of that."""
    state = state_dir or run_folder(spark, "import-state")
    run_import(spark, tables_dir, state)
    return read_import_log(spark, state)


def withdraw_source(spark: SparkSession, tables: Tables | SimpleNamespace, source_type: str, state_dir: str,
                    now: Column | None = None) -> DataFrame:
    """Take back all imports of a source type; returns the leads that it had supplied, as ``supplied_leads`` does.

    Writes the store without them: leads that nothing else supplied go with their scores and pairs, and the type's provenance and
    staged rows go in any case. Each removed lead is audited.
    """
    found = written(supplied_leads(tables.leads, tables.lead_sources, source_type), f"{state_dir}/withdrawn_leads")
    gone = found.filter("removed").select("lead_id")
    without = lambda df, c: df.join(gone.withColumnRenamed("lead_id", c), c, "left_anti")
    own = F.col("source_type") == source_type
    named = tables.lead_sources.filter(own).select(F.col("import_batch_id").alias("batch_id"), "row_number").distinct()
    batches = tables.import_batches.filter(own).select(F.col("id").alias("batch_id"))
    for name, rows in {
        "leads": without(tables.leads, "id"),
        "lead_scores": without(tables.lead_scores, "lead_id"),
        "dedupe_pairs": without(without(tables.dedupe_pairs, "lead_a_id"), "lead_b_id"),
        "lead_sources": tables.lead_sources.filter(~own),
        "import_rows": tables.import_rows.join(batches, "batch_id", "left_anti").join(named, ["batch_id", "row_number"], "left_anti"),
    }.items():
        written(rows, f"{state_dir}/{name}")
    append_audit(audit_rows(gone.withColumn("sourceType", F.lit(source_type)), "lead", "lead_id", "lead.withdrawn", F.struct("sourceType"),
                            run_time(now)), state_dir)
    return found


def withdraw_person_search(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Take back everything that person searches supplied."""
    return withdraw_source(spark, Tables(spark, tables_dir), "apollo_mock", state_dir or run_folder(spark, "withdrawal-state"))
