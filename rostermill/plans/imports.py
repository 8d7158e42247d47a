"""Import jobs over a folder of lead-store tables.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame; the
heavy lifting lives in :mod:`rostermill.operators`. The shared chain is

    import_rows --(batch mapping)--> mapped --> normalized --> validated
                 --> kept per email --> upsert / no-email leads / provenance

Only batches whose mapping is usable take part; a batch is promoted when it is
not yet 'completed'.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rostermill.functions.contact import normalize_email, parse_company_size
from rostermill.functions.text import ellipsize, js_trim
from rostermill.operators import mapping, promote, staging
from rostermill.plans import sqlparts as sp
from rostermill.plans.common import run_time
from rostermill.tables import Tables

IMPORT_OUTPUT_COLUMNS = (
    "id", "email", "email_normalized", "full_name", "company_name", "title", "industry",
    "company_size", "phone", "status", "archived_at", "merged_into_id", "created_at",
)


def validated_rows(import_rows: DataFrame, batches: DataFrame) -> DataFrame:
    """Mapped, normalized and validated distinct staged rows of batches with a usable mapping."""
    inverted = mapping.invert_mapping(batches)
    mapped = mapping.apply_mapping(import_rows, inverted, keep=("raw",))
    return staging.validate_rows(staging.normalize_rows(mapped))


def batch_order(batches: DataFrame) -> DataFrame:
    """Order key of each batch: (created_at, id); comparing structs needs no global ranking."""
    return batches.select(F.col("id").alias("batch_id"), F.struct("created_at", "id").alias("_ord"))


def importable_batches(batches: DataFrame) -> DataFrame:
    """Batches the import job takes: not completed and with a usable mapping."""
    return usable_batches(batches).filter(F.col("status") != "completed")


def usable_batches(batches: DataFrame) -> DataFrame:
    """All batches with a usable mapping, completed ones included."""
    inverted = mapping.invert_mapping(batches)
    ok = inverted.filter(F.col("rejected_reason").isNull()).select("batch_id").distinct()
    return batches.join(ok.withColumnRenamed("batch_id", "id"), "id", "left_semi")


@dataclass
class Promotion:
    """All frames of one import run, computed lazily from the same inputs."""

    validated: DataFrame
    kept: DataFrame
    upserted: DataFrame
    no_email: DataFrame
    resolved: DataFrame
    sources: DataFrame
    counts: DataFrame
    leads_after: DataFrame


def promote_batches(leads: DataFrame, import_rows: DataFrame, batches: DataFrame,
                    lead_sources: DataFrame, taken: DataFrame, now: Column,
                    materialize: Callable[[DataFrame], DataFrame] | None = None) -> Promotion:
    """Promote the rows of the ``taken`` batches, applied in (created_at, id) order.

    ``materialize`` (for example a reliable checkpoint) is applied to the
    validated rows when several outputs of the run are written, so the rows
    are parsed and validated once.
    """
    v = validated_rows(import_rows.join(taken.select(F.col("id").alias("batch_id")), "batch_id", "left_semi"),
                       taken)
    if materialize is not None:
        v = materialize(v)
    order = batch_order(taken)
    kept = promote.last_row_per_email(v)
    incoming = promote.incoming_by_email(kept, order)
    upserted = promote.upsert_leads(leads, incoming, now)
    no_email = promote.no_email_leads(v, leads, now)
    resolved = promote.resolve_lead_ids(v, upserted)
    sources = promote.new_sources(v, upserted, batches, lead_sources, now)
    counts = promote.batch_promote_counts(kept, order, leads, no_email)
    untouched = promote.leads_with_email_key(leads).filter(F.col("email_normalized").isNull())
    after = (
        upserted.select(*promote.LEAD_COLUMNS)
        .unionByName(untouched.select(*promote.LEAD_COLUMNS))
        .unionByName(no_email.select(*promote.LEAD_COLUMNS))
    )
    return Promotion(v, kept, upserted, no_email, resolved, sources, counts, after)


def promotion(spark: SparkSession, tables_dir: str, now: Column | None = None) -> Promotion:
    t = Tables(spark, tables_dir)
    batches = t.import_batches
    return promote_batches(t.leads, t.import_rows, batches, t.lead_sources, importable_batches(batches),
                           run_time(now))


def whole_promotion(spark: SparkSession, tables_dir: str) -> Promotion:
    """As ``promotion``, over the staged rows of completed batches too."""
    t = Tables(spark, tables_dir)
    return promote_batches(t.leads, t.import_rows, t.import_batches, t.lead_sources, usable_batches(t.import_batches),
                           run_time(None))


# ---------------------------------------------------------------- queries


def inverted_mappings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mapping.invert_mapping(Tables(spark, tables_dir).import_batches)


def mapped_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return mapping.apply_mapping(t.import_rows, mapping.invert_mapping(t.import_batches))


def normalized_staging_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return validated_rows(t.import_rows, t.import_batches).select(*staging.NORMALIZED_COLUMNS)


def normalized_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = mapped_rows(spark, tables_dir)
    return m.select("batch_id", "row_number", "email", normalize_email(F.col("email")).alias("email_normalized"))


def company_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = mapped_rows(spark, tables_dir)
    return m.select(
        "batch_id",
        "row_number",
        F.col("company_size").alias("company_size_text"),
        parse_company_size(F.col("company_size")).alias("company_size"),
    )


def validation_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return validated_rows(t.import_rows, t.import_batches).select(
        "batch_id", "row_number", "error_code", "validation_error"
    )


def batch_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return staging.batch_counts(validated_rows(t.import_rows, t.import_batches))


def batch_error_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return staging.error_report(validated_rows(t.import_rows, t.import_batches)).select(
        "batch_id", "row_number", "error_code"
    )


def rejected_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return staging.reject_rows(validated_rows(t.import_rows, t.import_batches))


def trimmed_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    e = staging.raw_entries(Tables(spark, tables_dir).import_rows)
    return e.select("batch_id", "row_number", "header", js_trim(F.col("cell")).alias("trimmed"))


def ellipsized_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    e = staging.raw_entries(Tables(spark, tables_dir).import_rows)
    return e.select("batch_id", "row_number", "header", ellipsize(F.col("cell")).alias("short"))


def kept_rows_per_email(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    kept = promote.last_row_per_email(validated_rows(t.import_rows, t.import_batches))
    return kept.select(
        "batch_id", "email_normalized", "row_number", "full_name", "company_name", "title",
        "industry", "company_size", "phone",
    )


def first_pending_batch(batches: DataFrame) -> DataFrame:
    """The earliest-created importable batch (ties: smaller id), as a one-row frame."""
    return importable_batches(batches).orderBy("created_at", "id").limit(1)


def fill_blank_upsert(spark: SparkSession, tables_dir: str, now: Column | None = None) -> DataFrame:
    """Upsert of the first pending batch alone; one row per lead with an email key."""
    t = Tables(spark, tables_dir)
    batches = t.import_batches
    p = promote_batches(t.leads, t.import_rows, batches, t.lead_sources, first_pending_batch(batches),
                        run_time(now))
    return p.upserted.select(
        "email_normalized", "email", "full_name", "company_name", "title", "industry",
        "company_size", "phone", "status", "archived_at", "merged_into_id",
    )


def insert_update_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads inserted and matched per imported batch; a batch without a valid row has zeros."""
    p = promotion(spark, tables_dir)
    return p.validated.select("batch_id").distinct().join(p.counts, "batch_id", "left").fillna(
        0, ["inserted_leads", "updated_leads"])


def resolved_lead_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return whole_promotion(spark, tables_dir).resolved


def inserted_no_email_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return whole_promotion(spark, tables_dir).no_email.select(
        "batch_id", "row_number", "full_name", "company_name", "title", "industry",
        "company_size", "phone", "status",
    )


def appended_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    p = whole_promotion(spark, tables_dir)
    cols = ("import_batch_id", "row_number", "lead_id", "source_type")
    return t.lead_sources.select(*cols).unionByName(p.sources.select(*cols))


def finalized_batches(spark: SparkSession, tables_dir: str, now: Column | None = None) -> DataFrame:
    """Status and counters of every batch after the import job."""
    t = Tables(spark, tables_dir)
    batches = t.import_batches
    p = promotion(spark, tables_dir, now)
    return finalize(batches, p)


def finalize(batches: DataFrame, p: Promotion, now: Column | None = None) -> DataFrame:
    mapping_check = mapping.invert_mapping(batches).groupBy("batch_id").agg(
        F.max("rejected_reason").alias("rejected_reason")
    )
    counts = staging.batch_counts(p.validated).join(p.counts, "batch_id", "left")
    b = batches.select(F.col("id").alias("batch_id"), "status", "started_at").join(mapping_check, "batch_id", "left")
    b = b.join(counts, "batch_id", "left")
    done = F.col("status") == "completed"
    failed = F.col("rejected_reason").isNotNull()

    def counter(c: str) -> Column:
        return F.when(done | failed, F.lit(None).cast("long")).otherwise(F.coalesce(F.col(c), F.lit(0)).cast("long"))

    return b.select(
        "batch_id",
        F.when(done, F.col("status")).when(failed, F.lit("failed")).otherwise(F.lit("completed")).alias("status"),
        *[counter(c).alias(c) for c in ("total_rows", "valid_rows", "error_rows", "inserted_leads", "updated_leads")],
    )


def import_staged_batches(spark: SparkSession, tables_dir: str, now: Column | None = None) -> DataFrame:
    """The whole leads snapshot after importing every pending batch with a usable mapping."""
    return promotion(spark, tables_dir, now).leads_after.select(*IMPORT_OUTPUT_COLUMNS)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_KNOWN = "('fullName', 'email', 'companyName', 'title', 'industry', 'companySize', 'phone')"
_FIELDS = (("fullName", "full_name"), ("email", "email"), ("companyName", "company_name"), ("title", "title"),
           ("industry", "industry"), ("companySize", "company_size"), ("phone", "phone"))


def _header_of(field: str) -> str:
    return (f"list_min(list_transform(list_filter(map_entries(mapping), lambda e: e.value = '{field}'), "
            f"lambda e: e.key))")


_MAPPING_CHECK_CTE = f"""
mapping_check AS (
  SELECT id AS batch_id,
    CASE WHEN mapping IS NULL THEN 'no_mapping'
         WHEN len(list_filter(map_values(mapping), lambda f: f IS NOT NULL AND f NOT IN {_KNOWN})) > 0
           THEN 'unknown_field:' || list_min(list_filter(map_values(mapping), lambda f: f IS NOT NULL AND f NOT IN {_KNOWN}))
         WHEN len(list_filter(map_values(mapping), lambda f: f IN {_KNOWN})) = 0 THEN 'no_mapping' END AS rejected_reason
  FROM import_batches)"""

_MAPPED_CTE = _MAPPING_CHECK_CTE + """,
headers AS (
  SELECT b.id AS batch_id, """ + ", ".join(f"{_header_of(f)} AS h_{c}" for f, c in _FIELDS) + """
  FROM import_batches b JOIN mapping_check v ON v.batch_id = b.id WHERE v.rejected_reason IS NULL),
staged AS (SELECT DISTINCT ON (batch_id, row_number) batch_id, row_number, raw FROM import_rows),
mapped AS (
  SELECT s.batch_id, s.row_number, s.raw, """ + ", ".join(
    f"CASE WHEN h.h_{c} IS NULL THEN NULL ELSE {sp.blank_null(f's.raw[h.h_{c}]')} END AS {c}" for _, c in _FIELDS) + """
  FROM staged s JOIN headers h USING (batch_id))"""

_VALIDATED_CTE = _MAPPED_CTE + f""",
normalized AS (
  SELECT batch_id, row_number, raw, email, {sp.email('email')} AS email_normalized, full_name,
         {sp.person('full_name')} AS full_name_normalized, company_name,
         {sp.company('company_name')} AS company_name_normalized, title, industry,
         company_size AS company_size_text, {sp.company_size('company_size')} AS company_size, phone
  FROM mapped),
validated AS (
  SELECT *,
    CASE WHEN email IS NOT NULL AND email_normalized IS NULL THEN 'invalid_email'
         WHEN email IS NULL AND full_name IS NULL AND company_name IS NULL THEN 'empty_row' END AS error_code
  FROM normalized)"""

INVERTED_MAPPINGS_SQL = f"""
WITH {_MAPPING_CHECK_CTE},
ent AS (SELECT id AS batch_id, unnest(map_entries(mapping)) AS e FROM import_batches)
SELECT ent.batch_id, e.value AS field, min(e.key) AS header, CAST(NULL AS VARCHAR) AS rejected_reason
FROM ent JOIN mapping_check v ON v.batch_id = ent.batch_id
WHERE v.rejected_reason IS NULL AND e.value IN {_KNOWN}
GROUP BY ent.batch_id, e.value
UNION ALL
SELECT batch_id, NULL, NULL, rejected_reason FROM mapping_check WHERE rejected_reason IS NOT NULL
"""

MAPPED_ROWS_SQL = f"""
WITH {_MAPPED_CTE}
SELECT batch_id, row_number, full_name, email, company_name, title, industry, company_size, phone FROM mapped
"""

NORMALIZED_EMAILS_SQL = f"""
WITH {_MAPPED_CTE}
SELECT batch_id, row_number, email, {sp.email('email')} AS email_normalized FROM mapped
"""

COMPANY_SIZES_SQL = f"""
WITH {_MAPPED_CTE}
SELECT batch_id, row_number, company_size AS company_size_text, {sp.company_size('company_size')} AS company_size
FROM mapped
"""

NORMALIZED_ROWS_SQL = f"""
WITH {_VALIDATED_CTE}
SELECT batch_id, row_number, email, email_normalized, full_name, full_name_normalized,
       CASE WHEN full_name_normalized IS NULL THEN NULL ELSE {sp.sorted_tokens('full_name_normalized')} END
         AS full_name_sorted,
       company_name, company_name_normalized, title, industry, company_size, phone
FROM validated
"""

VALIDATION_ERRORS_SQL = f"""
WITH {_VALIDATED_CTE}
SELECT batch_id, row_number, error_code,
  CASE error_code
    WHEN 'invalid_email' THEN 'Invalid email: ' ||
      CASE WHEN length(email) > 60 THEN left(email, 60) || '…' ELSE email END
    WHEN 'empty_row' THEN 'Row has no email, name or company' END AS validation_error
FROM validated
"""

BATCH_COUNTS_SQL = f"""
WITH {_VALIDATED_CTE}
SELECT batch_id, count(*) AS total_rows, count(*) FILTER (WHERE error_code IS NULL) AS valid_rows,
       count(*) FILTER (WHERE error_code IS NOT NULL) AS error_rows
FROM validated GROUP BY batch_id
"""

ERROR_REPORT_SQL = f"""
WITH {_VALIDATED_CTE}
SELECT batch_id, row_number, error_code FROM validated WHERE error_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY row_number) <= 100
"""

KEPT_ROWS_SQL = f"""
WITH {_VALIDATED_CTE}
SELECT batch_id, email_normalized, row_number, full_name, company_name, title, industry, company_size, phone
FROM validated WHERE error_code IS NULL AND email_normalized IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY batch_id, email_normalized ORDER BY row_number DESC) = 1
"""

TRIMMED_CELLS_SQL = f"""
WITH staged AS (SELECT DISTINCT ON (batch_id, row_number) batch_id, row_number, raw FROM import_rows),
e AS (SELECT batch_id, row_number, unnest(map_entries(raw)) AS kv FROM staged)
SELECT batch_id, row_number, kv.key AS header, {sp.trim('kv.value')} AS trimmed FROM e
"""

ELLIPSIZED_CELLS_SQL = """
WITH staged AS (SELECT DISTINCT ON (batch_id, row_number) batch_id, row_number, raw FROM import_rows),
e AS (SELECT batch_id, row_number, unnest(map_entries(raw)) AS kv FROM staged)
SELECT batch_id, row_number, kv.key AS header,
       CASE WHEN length(kv.value) > 60 THEN left(kv.value, 60) || '…' ELSE kv.value END AS short FROM e
"""
