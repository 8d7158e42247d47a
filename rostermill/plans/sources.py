"""One import for every kind of source.

A source supplies flat rows, a mapping, its type and a label; it never writes
leads. Whatever the sources are, their batches go through the same durable import, in
the order in which they came in. A source that cannot be read is reported and left
out, and the others are imported all the same.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from types import SimpleNamespace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from rostermill.functions.hashing import uuid_from_text
from rostermill.operators.audit import audit_rows
from rostermill.plans.common import run_time
from rostermill.plans.files import run_folder
from rostermill.plans.jobs import append_new, run_import
from rostermill.sources import csv_files, people
from rostermill.streaming.ingest import pending_batches
from rostermill.tables import Tables
from rostermill.versions import latest_version

COUNTERS = ("total_rows", "valid_rows", "error_rows", "inserted_leads", "updated_leads")


@dataclass(frozen=True)
class Source:
    """What a source supplies to the import.

    ``batches`` has (source_id, label, mapping, created_at) and ``rows`` has (source_id, row_number, raw). ``rejected`` may
    hold (source_id, reason) of what the source itself turned away.
    """

    batches: DataFrame
    rows: DataFrame
    rejected: DataFrame | None = None


def uploaded_files(files: DataFrame, templates: DataFrame) -> Source:
    """Landing files that pass the gate, mapped by their saved template, else by the guess."""
    gate = csv_files.file_gate(files)
    accepted = files.join(gate.filter("accepted").select("upload_id"), "upload_id", "left_semi")
    return Source(
        pending_batches(accepted, templates).select(F.col("id").alias("source_id"), F.col("filename").alias("label"), "mapping", "created_at"),
        csv_files.csv_scan(accepted).select(F.col("batch_id").cast("string").alias("source_id"), "row_number", "raw"),
        gate.filter("not accepted").select(F.col("upload_id").cast("string").alias("source_id"), "reason"))


def fetched_people(records: DataFrame) -> Source:
    """Person records, one batch per search label."""
    fields = F.create_map(*[F.lit(x) for pair in people.PERSON_MAPPING.items() for x in pair])
    return Source(
        records.groupBy(F.col("search_label").alias("source_id")).agg(F.min("fetched_at").alias("created_at")).select(
            "source_id", F.col("source_id").alias("label"), fields.alias("mapping"), "created_at"),
        people.people_staged_rows(records).select(F.col("label").alias("source_id"), "row_number", "raw"))


def import_sources(spark: SparkSession, sources: Mapping[str, Callable[[], Source]], tables: Tables | SimpleNamespace,
                   state_dir: str, now: Column | None = None) -> DataFrame:
    """Import every batch of ``sources`` (source type -> what supplies it) into the state folder.

    Batches are applied one after another by created_at, source type and source id. ``tables`` has the starting leads, lead_sources and
    dedupe_pairs. Stopped runs are taken up again, and sources staged before are not staged twice. Returns a row
    per batch: (source_type, source_id, status, total_rows, valid_rows, error_rows, inserted_leads, updated_leads), with
    null counters for one whose mapping is unusable.
    """
    ts = run_time(now)
    staged, registered = f"{state_dir}/raw_rows", f"{state_dir}/registered"

    def audit(rows: DataFrame, action: str, payload: Column) -> None:
        event = audit_rows(rows, "import_batch", "id", action, payload, ts)
        append_new(spark, event.withColumn("audit_id", uuid_from_text(F.concat_ws(":", "action", "entity_id"))),
                   f"{state_dir}/audit", ["audit_id"])

    for source_type, supply in sources.items():
        own = F.concat(F.lit(f"{source_type}:"), "source_id")  # ids sort by source type, then source id
        try:
            source = supply()
            append_new(spark, source.rows.select(own.alias("batch_id"), "row_number", "raw", ts.alias("staged_at")), staged,
                       ["batch_id", "row_number"])
            if source.rejected is not None:
                append_new(spark, source.rejected.select(F.lit(source_type).alias("source_type"), "source_id", "reason"),
                           f"{state_dir}/rejected_sources", ["source_type", "source_id"])
            batches = source.batches.select(
                own.alias("id"), F.col("label").alias("filename"), F.lit(source_type).alias("source_type"), "source_id",
                F.lit("pending").alias("status"), "mapping", F.lit(None).cast("string").alias("error"), "created_at",
                F.lit(None).cast("timestamp").alias("started_at"), F.lit(None).cast("timestamp").alias("finished_at"))
            append_new(spark, batches, registered, ["id"])
            audit(batches, "import.uploaded", F.struct(F.col("filename").alias("label"), F.col("source_type").alias("sourceType")))
        except Exception as error:  # one source's failure is recorded, the others go on
            audit(spark.createDataFrame([(source_type, str(error).split("\n")[0][:500])], "id string, error string"),
                  "import.failed", F.struct("error"))
    try:
        waiting = spark.read.parquet(registered)
    except AnalysisException:  # no source could be read
        return spark.createDataFrame([], "source_type string, source_id string, status string, " + ", ".join(f"{c} long" for c in COUNTERS))
    run_import(spark, SimpleNamespace(
        leads=tables.leads, lead_sources=tables.lead_sources, dedupe_pairs=tables.dedupe_pairs,
        import_batches=waiting, import_rows=spark.read.parquet(staged)), state_dir, now)
    done = spark.read.parquet(f"{state_dir}/batches/v={latest_version(spark, f'{state_dir}/batches')}")
    return done.select("source_type", "source_id", "status", *COUNTERS)


def import_all_sources(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Import all waiting files and person records in one run; a result per source."""
    t = Tables(spark, tables_dir)
    return import_sources(spark, {
        "csv": lambda: uploaded_files(t.upload_files, t.mapping_templates),
        "apollo_mock": lambda: fetched_people(t.people_records),
    }, t, state_dir or run_folder(spark, "sources-state"))
