"""Import quality reports over a folder of lead-store tables.

All of them are partial aggregations (map-side combine), so a batch or an
address holding a large share of rows adds no skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rostermill.operators import review
from rostermill.operators.frames import attach_row
from rostermill.operators.listing import STATUS_ORDER
from rostermill.operators.promote import valid_rows
from rostermill.plans import imports
from rostermill.plans.imports import validated_rows
from rostermill.tables import Tables


def utc_month(at: Column) -> Column:
    """First day of the month of a time in UTC, whatever the session's time zone."""
    return F.trunc(F.to_date(F.to_utc_timestamp(at, F.current_timezone())), "month")


def _validated(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    t = Tables(spark, tables_dir)
    return validated_rows(t.import_rows, t.import_batches), t.import_batches


def batch_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source type and month of batch creation: batches, rows, invalid rows and share, rows without email."""
    v, batches = _validated(spark, tables_dir)
    b = batches.select(F.col("id").alias("batch_id"), "source_type",
                       utc_month(F.col("created_at")).alias("month"))
    j = v.join(b, "batch_id")
    err = F.col("error_code").isNotNull()
    return j.groupBy("source_type", "month").agg(
        F.countDistinct("batch_id").alias("batches"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(err).alias("error_rows"),
        F.count_if(~err & F.col("email").isNull()).alias("no_email_rows"),
    ).withColumn("error_share", F.col("error_rows") / F.col("rows"))


def hot_email_report(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """The normalized emails with the most valid staged rows, with their share of all emailed rows."""
    v, _ = _validated(spark, tables_dir)
    e = valid_rows(v).filter(F.col("email_normalized").isNotNull())
    per = e.groupBy("email_normalized").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("batch_id").alias("batches"),
        F.countDistinct("email").alias("raw_variants"),
    )
    total = per.agg(F.sum("rows").alias("_all"))
    order = [F.col("rows").desc(), F.col("email_normalized").asc()]
    ranked = per.orderBy(*order).limit(top).withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return attach_row(ranked, total).select(
        "email_normalized", F.col("rank").cast("int").alias("rank"), "rows", "batches", "raw_variants",
        (F.col("rows") / F.col("_all")).alias("share"),
    )


def email_collapse_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: valid emailed rows, distinct emails among them, and rows collapsed by exact match."""
    v, _ = _validated(spark, tables_dir)
    e = valid_rows(v).filter(F.col("email_normalized").isNotNull())
    return e.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("emailed_rows"),
        F.countDistinct("email_normalized").alias("distinct_emails"),
    ).withColumn("collapsed", F.col("emailed_rows") - F.col("distinct_emails"))


def approx_distinct_emails(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct normalized emails per batch (relative error about ``rsd``)."""
    v, _ = _validated(spark, tables_dir)
    e = valid_rows(v).filter(F.col("email_normalized").isNotNull())
    return e.groupBy("batch_id").agg(F.approx_count_distinct("email_normalized", rsd).alias("distinct_emails"))


def late_staged_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per finished batch: staged rows that arrived after it finished and the longest delay."""
    t = Tables(spark, tables_dir)
    b = t.import_batches.filter(F.col("finished_at").isNotNull()).select(F.col("id").alias("batch_id"), "finished_at")
    r = t.import_rows.select("batch_id", "row_number", "staged_at").join(b, "batch_id")
    late = r.filter(F.col("staged_at") > F.col("finished_at"))
    delay = F.floor((F.unix_micros(F.col("staged_at")) - F.unix_micros(F.col("finished_at"))) / 1_000_000)
    return late.groupBy("batch_id").agg(
        F.countDistinct("row_number").alias("late_rows"),
        F.max(delay).cast("long").alias("max_delay_seconds"),
    )


def funnel_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads in each status at the end of every month between the first and the last requested status change.

    Each lead has a status over runs of months, which count as one more in the first month and one less after the
    last; sums over time give the numbers. So a lead costs as much as it has changes, not months.
    """
    t = Tables(spark, tables_dir)
    requests = review.apply_status_changes(t.review_actions, t.leads, F.current_timestamp()).outcomes.filter(
        "outcome in ('applied', 'superseded')")
    changes = requests.groupBy("lead_id", utc_month(F.col("requested_at")).alias("begin")).agg(
        F.max_by("new_status", F.struct("requested_at", "action_id")).alias("status"))
    span = changes.agg(F.min("begin").alias("_from"), F.max("begin").alias("_to"))
    first = F.lit("0001-01-01").cast("date")
    lives = t.leads.select(F.col("id").alias("lead_id"), "status", utc_month(F.col("created_at")).alias("_born"), utc_month(F.col("archived_at")).alias("_gone"))
    runs = lives.select("lead_id", first.alias("begin"), "status").unionByName(changes)
    until = F.lead("begin").over(Window.partitionBy("lead_id").orderBy("begin"))
    runs = attach_row(runs.withColumn("end", until).join(lives.drop("status"), "lead_id"), span).select(
        "status", F.greatest("begin", "_born", "_from").alias("begin"), F.least("end", "_gone").alias("end"))  # least passes over nulls
    steps = runs.filter(F.col("status").isin(*STATUS_ORDER) & (F.col("end").isNull() | (F.col("begin") < F.col("end")))).select(
        "status", F.explode(F.array(F.struct(F.col("begin").alias("month"), F.lit(1).alias("n")), F.struct(F.col("end").alias("month"), F.lit(-1).alias("n")))).alias("_s"))
    grid = span.filter("_from is not null").select(F.explode(F.expr("sequence(_from, _to, interval 1 month)")).alias("month")).select(
        "month", F.explode(F.array(*[F.lit(x) for x in STATUS_ORDER])).alias("status"), F.lit(0).alias("n"))
    sums = steps.select("_s.month", "status", "_s.n").filter("month is not null").unionByName(grid.select("month", "status", "n")).groupBy(
        "month", "status").agg(F.sum("n").alias("n"))
    total = F.sum("n").over(Window.partitionBy("status").orderBy("month"))
    return sums.withColumn("leads", total.cast("long")).join(grid.select("month", "status"), ["month", "status"], "left_semi").select(
        "month", "status", "leads")


def lead_source_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per import batch, the leads it created, those it matched, and how many of both were merged away later.

    A lead was created by the batch of its earliest provenance row. Provenance is first reduced to a row per
    lead and batch, so a lead that most rows point at costs no more than the number of batches.
    """
    t = Tables(spark, tables_dir)
    known = t.leads.select(F.col("id").alias("lead_id"), F.when(F.col("merged_into_id").isNotNull(), F.col("archived_at")).alias("_merged"))
    held = t.lead_sources.groupBy("lead_id", "import_batch_id").agg(
        F.min(F.struct("created_at", "id")).alias("_first")).join(known, "lead_id")
    creator = held.groupBy("lead_id").agg(F.min_by("import_batch_id", "_first").alias("_creator"))
    created = F.col("import_batch_id").eqNullSafe(F.col("_creator"))
    counts = held.join(creator, "lead_id").groupBy(F.col("import_batch_id").alias("batch_id")).agg(
        F.count_if(created).alias("created_leads"), F.count_if(~created).alias("matched_leads"),
        F.count_if(F.col("_merged") > F.col("_first.created_at")).alias("merged_leads"))
    return t.import_batches.select(F.col("id").alias("batch_id")).join(counts, "batch_id", "left").fillna(
        0, ["created_leads", "matched_leads", "merged_leads"])


# ---------------------------------------------------------------- reference SQL (DuckDB)

_VALID = f"""WITH {imports._VALIDATED_CTE},
valid AS (SELECT * FROM validated WHERE error_code IS NULL AND email_normalized IS NOT NULL)"""

LATE_STAGED_ROWS_SQL = """
SELECT r.batch_id, count(DISTINCT r.row_number) AS late_rows,
       max(floor(epoch_us(r.staged_at - b.finished_at) / 1000000))::BIGINT AS max_delay_seconds
FROM import_rows r JOIN import_batches b ON b.id = r.batch_id
WHERE b.finished_at IS NOT NULL AND r.staged_at > b.finished_at
GROUP BY r.batch_id
"""

EMAIL_COLLAPSE_SQL = _VALID + """
SELECT batch_id, count(*) AS emailed_rows, count(DISTINCT email_normalized) AS distinct_emails,
       count(*) - count(DISTINCT email_normalized) AS collapsed
FROM valid GROUP BY batch_id
"""

HOT_EMAIL_SQL = _VALID + """,
per AS (SELECT email_normalized, count(*) AS rows, count(DISTINCT batch_id) AS batches,
               count(DISTINCT email) AS raw_variants FROM valid GROUP BY email_normalized)
SELECT email_normalized, CAST(row_number() OVER (ORDER BY rows DESC, email_normalized) AS INTEGER) AS rank,
       rows, batches, raw_variants, rows / (SELECT count(*) FROM valid) AS share
FROM per ORDER BY rows DESC, email_normalized LIMIT 20
"""

BATCH_QUALITY_SQL = f"""WITH {imports._VALIDATED_CTE}
SELECT b.source_type, CAST(date_trunc('month', b.created_at) AS DATE) AS month,
       count(DISTINCT v.batch_id) AS batches, count(*) AS rows,
       count(*) FILTER (WHERE v.error_code IS NOT NULL) AS error_rows,
       count(*) FILTER (WHERE v.error_code IS NULL AND v.email IS NULL) AS no_email_rows,
       count(*) FILTER (WHERE v.error_code IS NOT NULL) / count(*) AS error_share
FROM validated v JOIN import_batches b ON b.id = v.batch_id
GROUP BY ALL
"""

LEAD_SOURCE_BATCHES_SQL = """
WITH held AS (
  SELECT s.*, l.merged_into_id, l.archived_at,
         first_value(s.import_batch_id) OVER (PARTITION BY s.lead_id ORDER BY s.created_at, s.id) AS creator,
         min(s.created_at) OVER (PARTITION BY s.lead_id, s.import_batch_id) AS came
  FROM lead_sources s JOIN leads l ON l.id = s.lead_id)
SELECT b.id AS batch_id,
       count(DISTINCT h.lead_id) FILTER (h.creator = b.id) AS created_leads,
       count(DISTINCT h.lead_id) FILTER (h.creator IS DISTINCT FROM b.id) AS matched_leads,
       count(DISTINCT h.lead_id) FILTER (h.merged_into_id IS NOT NULL AND h.archived_at > h.came) AS merged_leads
FROM import_batches b LEFT JOIN held h ON h.import_batch_id = b.id GROUP BY b.id
"""
