"""Listing, search, sort, paging and per-lead views of the lead store."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rostermill.functions.text import normalize_company, normalize_person_name
from rostermill.operators.frames import attach_row

# Lead statuses in the order the listing sorts them.
STATUS_ORDER = ("new", "contacted", "qualified", "won", "lost")

SORT_KEYS = ("created_at", "updated_at", "name", "company", "status", "rule_score", "ai_score")


def active(leads: DataFrame) -> DataFrame:
    """Leads that are not archived."""
    return leads.filter(F.col("archived_at").isNull())


def status_ordinal(c: Column) -> Column:
    """1..5 for new, contacted, qualified, won, lost; null for any other value."""
    expr = F.lit(None).cast("int")
    for i, s in reversed(list(enumerate(STATUS_ORDER, start=1))):
        expr = F.when(c == s, F.lit(i)).otherwise(expr)
    return expr


def latest_score_rows(scores: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """One row per (lead_id, kind): the latest updated_at, ties broken by the larger score.

    ``columns`` names the value columns to keep (all by default); naming only
    what is needed keeps the Parquet scan narrow.
    """
    cols = list(columns) if columns else [c for c in scores.columns if c not in ("lead_id", "kind")]
    best = scores.groupBy("lead_id", "kind").agg(
        F.max_by(F.struct(*cols), F.struct("updated_at", "score")).alias("_s")
    )
    return best.select("lead_id", "kind", "_s.*")


def scores_side_by_side(scores: DataFrame) -> DataFrame:
    """Rule score and model score, reason and status per lead, in one aggregation."""
    s = latest_score_rows(scores, ("score", "reason", "status"))
    rule = F.col("kind") == "rule"
    ai = F.col("kind") == "ai"
    return s.groupBy("lead_id").agg(
        F.max(F.when(rule, F.col("score"))).alias("rule_score"),
        F.max(F.when(ai, F.col("score"))).alias("ai_score"),
        F.max(F.when(ai, F.col("reason"))).alias("ai_reason"),
        F.max(F.when(ai, F.col("status"))).alias("ai_status"),
    )


def with_scores(leads: DataFrame, scores: DataFrame) -> DataFrame:
    """Leads with rule_score, ai_score, ai_reason, ai_status (null when missing): one left join."""
    side = scores_side_by_side(scores).withColumnRenamed("lead_id", "id")
    return leads.join(side, "id", "left")


@dataclass(frozen=True)
class LeadQuery:
    """Filters and sort of a lead listing.

    ``search`` is a case-insensitive substring of name, email or company
    (accents not folded, wildcard characters literal); ``status`` and
    ``industry`` are exact. ``sort`` is one of :data:`SORT_KEYS`.
    """

    search: str | None = None
    status: str | None = None
    industry: str | None = None
    sort: str = "created_at"
    ascending: bool = False


def filter_leads(leads: DataFrame, q: LeadQuery) -> DataFrame:
    """Active leads under the query's filters (pushed down to the scan where possible)."""
    df = active(leads)
    if q.status is not None:
        df = df.filter(F.col("status") == q.status)
    if q.industry is not None:
        df = df.filter(F.col("industry") == q.industry)
    if q.search:
        term = F.lit(q.search.lower())
        hit = (
            F.coalesce(F.lower(F.col("full_name")).contains(term), F.lit(False))
            | F.coalesce(F.lower(F.col("email")).contains(term), F.lit(False))
            | F.coalesce(F.lower(F.col("company_name")).contains(term), F.lit(False))
        )
        df = df.filter(hit)
    return df


def sort_columns(q: LeadQuery) -> list[Column]:
    """Order of the listing. Ascending puts nulls last and descending nulls first, except
    scores, which put nulls last both ways; id ascending breaks ties."""
    if q.sort == "name":
        key = normalize_person_name(F.col("full_name"))
    elif q.sort == "company":
        key = normalize_company(F.col("company_name"))
    elif q.sort == "status":
        key = status_ordinal(F.col("status"))
    elif q.sort in ("rule_score", "ai_score", "created_at", "updated_at"):
        key = F.col(q.sort)
    else:
        raise ValueError(f"unknown sort key {q.sort!r}; expected one of {SORT_KEYS}")
    if q.sort in ("rule_score", "ai_score"):
        k = key.asc_nulls_last() if q.ascending else key.desc_nulls_last()
    else:
        k = key.asc_nulls_last() if q.ascending else key.desc_nulls_first()
    return [k, F.col("id").asc()]


def needs_scores(q: LeadQuery) -> bool:
    return q.sort in ("rule_score", "ai_score")


def page(leads: DataFrame, scores: DataFrame, q: LeadQuery, page_no: int = 1, size: int = 50) -> DataFrame:
    """Rows of one page with their 1-based position in the whole order and the total count.

    Only the first ``page_no * size`` rows are ranked (a top-k, no global sort);
    the total is counted on the filtered leads without the score join.
    """
    if page_no < 1 or size < 1:
        raise ValueError("page and size must be positive")
    filtered = filter_leads(leads, q)
    rows = with_scores(filtered, scores) if needs_scores(q) else filtered
    order = sort_columns(q)
    top = rows.orderBy(*order).limit(page_no * size)
    w = Window.orderBy(*order)
    ranked = top.withColumn("position", F.row_number().over(w).cast("long"))
    total = filtered.agg(F.count(F.lit(1)).alias("total"))
    return attach_row(ranked.filter(F.col("position") > (page_no - 1) * size), total)


def lead_history(leads: DataFrame, sources: DataFrame, batches: DataFrame) -> DataFrame:
    """Per active lead: number of provenance rows, first and last source time, batch file names."""
    s = sources.join(
        batches.select(F.col("id").alias("import_batch_id"), "filename"), "import_batch_id", "left"
    )
    per_lead = s.groupBy("lead_id").agg(
        F.count(F.lit(1)).alias("source_count"),
        F.min("created_at").alias("first_source_at"),
        F.max("created_at").alias("last_source_at"),
        F.array_sort(F.collect_set("filename")).alias("filenames"),
    )
    a = active(leads).select("id")
    return a.join(per_lead.withColumnRenamed("lead_id", "id"), "id", "left").select(
        "id",
        F.coalesce(F.col("source_count"), F.lit(0)).cast("long").alias("source_count"),
        "first_source_at",
        "last_source_at",
        F.coalesce(F.col("filenames"), F.array().cast("array<string>")).alias("filenames"),
    )


def import_history(batches: DataFrame, limit: int = 50) -> DataFrame:
    """The newest ``limit`` batches (created_at desc, then id), with their position."""
    order = [F.col("created_at").desc_nulls_last(), F.col("id").asc()]
    top = batches.orderBy(*order).limit(limit)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order))).select(
        "id", "position", "filename", "source_type", "status"
    )


def status_counts(leads: DataFrame) -> DataFrame:
    """Active leads per status with the listing's status order."""
    return (
        active(leads)
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("leads"))
        .select("status", status_ordinal(F.col("status")).alias("status_order"), "leads")
    )
