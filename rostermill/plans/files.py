"""Landing files and person records: gate, parse, preview, guess mappings, stage, import."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rostermill.functions.hashing import uuid_from_text
from rostermill.operators import mapping
from rostermill.plans.common import run_time
from rostermill.plans.imports import IMPORT_OUTPUT_COLUMNS, promote_batches
from rostermill.session import require_checkpoint_dir
from rostermill.sources import csv_files, people, staging
from rostermill.tables import Tables


def scanned_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_files.csv_scan(Tables(spark, tables_dir).upload_files)


def gated_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_files.file_gate(Tables(spark, tables_dir).upload_files)


def previewed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_files.preview_rows(Tables(spark, tables_dir).upload_files)


def guessed_mappings(spark: SparkSession, tables_dir: str) -> DataFrame:
    headers = csv_files.file_headers(Tables(spark, tables_dir).upload_files)
    return mapping.guess_mapping(headers)


def template_mappings(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    files = t.upload_files.dropDuplicates(["upload_id"])
    guesses = mapping.guess_mapping(csv_files.file_headers(files))
    return mapping.resolve_template_mappings(files, t.mapping_templates, guesses)


def flat_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    return people.flatten_people(Tables(spark, tables_dir).people_records)


def accepted_rows(files: DataFrame) -> DataFrame:
    """Parsed rows of files that pass the gate."""
    ok = csv_files.file_gate(files).filter("accepted").select("upload_id")
    return csv_files.csv_scan(files.join(ok, "upload_id", "left_semi"))


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for this run's output inside the shared checkpoint folder."""
    return f"{require_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stage_batches(spark: SparkSession, tables_dir: str, stage_dir: str | None = None, runs: int = 2) -> DataFrame:
    """Stage the parsed rows of accepted files ``runs`` times; a file staged again replaces its own rows."""
    path = stage_dir or run_folder(spark, "staged")
    rows = accepted_rows(Tables(spark, tables_dir).upload_files)
    for _ in range(runs):
        staging.stage_rows(spark, rows, path)
    return staging.read_staged(spark, path)


def person_batches(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(staged rows, batches) for person records: one pending batch per search label."""
    staged = people.people_staged_rows(records)
    batch_id = uuid_from_text(F.concat(F.lit("search:"), F.col("label")))
    rows = staged.select(batch_id.alias("batch_id"), "row_number", "raw", "label", "fetched_at")
    person_map = F.create_map(*[x for k, v in people.PERSON_MAPPING.items() for x in (F.lit(k), F.lit(v))])
    batches = rows.groupBy("batch_id", "label").agg(F.min("fetched_at").alias("created_at")).select(
        F.col("batch_id").alias("id"),
        F.col("label").alias("filename"),
        F.lit("apollo_mock").alias("source_type"),
        F.lit("pending").alias("status"),
        person_map.alias("mapping"),
        F.lit(None).cast("string").alias("error"),
        "created_at",
        F.lit(None).cast("timestamp").alias("started_at"),
        F.lit(None).cast("timestamp").alias("finished_at"),
    )
    return rows.select("batch_id", "row_number", "raw"), batches


def import_people_records(spark: SparkSession, tables_dir: str, now: Column | None = None) -> DataFrame:
    """Leads snapshot after importing person records, one batch per search label in fetch order."""
    t = Tables(spark, tables_dir)
    rows, batches = person_batches(t.people_records)
    p = promote_batches(t.leads, rows, batches, t.lead_sources, batches, run_time(now))
    return p.leads_after.select(*IMPORT_OUTPUT_COLUMNS)

