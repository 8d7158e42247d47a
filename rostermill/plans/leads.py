"""Per-lead views over a folder of lead-store tables: normal forms, listing, export, checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostermill.functions.contact import email_domain, email_domain_type, normalize_email, phone_valid
from rostermill.functions.csv_cells import escape_csv_cell
from rostermill.functions.hashing import pair_hash
from rostermill.functions.text import fold_diacritics, normalize_company, normalize_person_name, sort_name_tokens
from rostermill.operators import listing
from rostermill.plans import sqlparts as sp
from rostermill.operators.exporting import EXPORT_HEADER, export_lines
from rostermill.operators.listing import LeadQuery, active
from rostermill.tables import Tables


def folded_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    leads = Tables(spark, tables_dir).leads
    return leads.select(
        "id",
        fold_diacritics(F.col("full_name")).alias("folded_name"),
        fold_diacritics(F.col("company_name")).alias("folded_company"),
    )


def person_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    leads = Tables(spark, tables_dir).leads
    return leads.select("id", normalize_person_name(F.col("full_name")).alias("full_name_normalized"))


def sorted_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    leads = Tables(spark, tables_dir).leads
    return leads.select("id", sort_name_tokens(normalize_person_name(F.col("full_name"))).alias("full_name_sorted"))


def company_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    leads = Tables(spark, tables_dir).leads
    return leads.select("id", normalize_company(F.col("company_name")).alias("company_name_normalized"))


def phone_validity(spark: SparkSession, tables_dir: str) -> DataFrame:
    leads = Tables(spark, tables_dir).leads
    return leads.select("id", "phone", phone_valid(F.col("phone")).alias("phone_valid"))


def email_domain_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    leads = Tables(spark, tables_dir).leads
    t = email_domain_type(F.col("email"))
    return leads.select(
        "id", email_domain(F.col("email")).alias("email_domain"), t.alias("domain_type"),
        (t == "company").alias("is_company_domain"),
    )


def escaped_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    leads = Tables(spark, tables_dir).leads
    return leads.select(
        "id",
        *[escape_csv_cell(F.col(c)).alias(f"{c}_cell") for c in ("full_name", "email", "company_name", "title")],
    )


def status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listing.status_counts(Tables(spark, tables_dir).leads)


def search_leads(spark: SparkSession, tables_dir: str, term: str = "nguyễn", status: str | None = "new",
                 industry: str | None = None) -> DataFrame:
    """Active leads whose name, email or company contains ``term`` (case-insensitive, accents kept)."""
    q = LeadQuery(search=term, status=status, industry=industry)
    return listing.filter_leads(Tables(spark, tables_dir).leads, q).select("id", "full_name", "email", "company_name")


def leads_page(spark: SparkSession, tables_dir: str, industry: str | None = "retail", sort: str = "company",
               ascending: bool = True, page_no: int = 2, size: int = 50) -> DataFrame:
    """One page of the filtered, sorted listing with positions and the total."""
    t = Tables(spark, tables_dir)
    q = LeadQuery(industry=industry, sort=sort, ascending=ascending)
    p = listing.page(t.leads, t.lead_scores, q, page_no, size)
    return p.select("id", "position", normalize_company(F.col("company_name")).alias("company_name_normalized"),
                    "total")


def export_csv_lines(spark: SparkSession, tables_dir: str, industry: str | None = "retail",
                     sort: str = "company", ascending: bool = True) -> DataFrame:
    """Lines of the CSV export (header is line 0) for the filtered, sorted listing, no row limit."""
    t = Tables(spark, tables_dir)
    q = LeadQuery(industry=industry, sort=sort, ascending=ascending)
    return export_lines(t.leads, t.lead_scores, q)


def lead_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return listing.lead_history(t.leads, t.lead_sources, t.import_batches)


def import_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listing.import_history(Tables(spark, tables_dir).import_batches)


def check_invariants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every violation of the lead store's integrity rules, as (rule, subject) rows.

    Keys with a null part are not compared (as a unique index treats nulls as distinct).
    """
    t = Tables(spark, tables_dir)
    leads = t.leads

    def dup(df: DataFrame, rule: str, subject: F.Column) -> DataFrame:
        return (
            df.select(subject.alias("subject"))
            .filter(F.col("subject").isNotNull())
            .groupBy("subject")
            .count()
            .filter(F.col("count") > 1)
            .select(F.lit(rule).alias("rule"), "subject")
        )

    email = dup(leads, "email_unique", normalize_email(F.col("email")))
    ids = dup(leads, "lead_id_unique", F.col("id"))
    pairs = dup(t.dedupe_pairs, "pair_unique", pair_hash(F.col("lead_a_id"), F.col("lead_b_id")))
    scores = dup(t.lead_scores, "score_unique", F.concat(F.col("lead_id"), F.lit(":"), F.col("kind")))
    sources = dup(t.lead_sources, "source_unique",
                  F.concat(F.col("import_batch_id"), F.lit(":"), F.col("row_number").cast("string")))
    targets = active(leads).select(F.col("id").alias("merged_into_id")).distinct()
    pointing = leads.filter(F.col("merged_into_id").isNotNull()).select("id", "merged_into_id")
    bad_target = pointing.join(targets, "merged_into_id", "left_anti").select(
        F.lit("merge_target_active").alias("rule"), F.col("id").alias("subject")
    ).distinct()
    return email.unionByName(ids).unionByName(pairs).unionByName(scores).unionByName(sources).unionByName(bad_target)


def company_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per normalized company: active leads, free-mail leads and average rule score."""
    t = Tables(spark, tables_dir)
    a = listing.with_scores(active(t.leads), t.lead_scores)
    a = a.withColumn("company_name_normalized", normalize_company(F.col("company_name"))).filter(
        F.col("company_name_normalized").isNotNull()
    )
    return a.groupBy("company_name_normalized").agg(
        F.count(F.lit(1)).alias("leads"),
        F.count_if(email_domain_type(F.col("email")) == "free").alias("free_mail"),
        F.avg("rule_score").alias("avg_rule_score"),
    )


__all__ = [
    "EXPORT_HEADER", "check_invariants", "company_names", "company_rollup", "email_domain_types", "escaped_cells",
    "export_csv_lines", "folded_names", "import_history", "lead_history", "leads_page", "person_names",
    "phone_validity", "search_leads", "sorted_names", "status_counts",
]


# ---------------------------------------------------------------- reference SQL (DuckDB)

FOLDED_NAMES_SQL = f"""
SELECT id, {sp.fold('full_name')} AS folded_name, {sp.fold('company_name')} AS folded_company FROM leads
"""

PERSON_NAMES_SQL = f"SELECT id, {sp.person('full_name')} AS full_name_normalized FROM leads"

SORTED_NAMES_SQL = f"""
SELECT id, CASE WHEN n IS NULL THEN NULL ELSE {sp.sorted_tokens('n')} END AS full_name_sorted
FROM (SELECT id, {sp.person('full_name')} AS n FROM leads)
"""

COMPANY_NAMES_SQL = f"SELECT id, {sp.company('company_name')} AS company_name_normalized FROM leads"

PHONE_VALIDITY_SQL = f"SELECT id, phone, {sp.phone_valid('phone')} AS phone_valid FROM leads"

EMAIL_DOMAIN_TYPES_SQL = f"""
SELECT id, CASE WHEN e IS NULL THEN NULL ELSE split_part(e, '@', 2) END AS email_domain,
       {sp.domain_type('email')} AS domain_type, {sp.domain_type('email')} = 'company' AS is_company_domain
FROM (SELECT *, {sp.email('email')} AS e FROM leads)
"""

ESCAPED_CELLS_SQL = f"""
SELECT id, {sp.escape_cell('full_name')} AS full_name_cell, {sp.escape_cell('email')} AS email_cell,
       {sp.escape_cell('company_name')} AS company_name_cell, {sp.escape_cell('title')} AS title_cell
FROM leads
"""

STATUS_COUNTS_SQL = """
SELECT status,
       CASE status WHEN 'new' THEN 1 WHEN 'contacted' THEN 2 WHEN 'qualified' THEN 3 WHEN 'won' THEN 4
                   WHEN 'lost' THEN 5 END AS status_order,
       count(*) AS leads
FROM leads WHERE archived_at IS NULL GROUP BY status
"""

SEARCH_LEADS_SQL = """
SELECT id, full_name, email, company_name FROM leads
WHERE archived_at IS NULL AND status = 'new'
  AND (coalesce(contains(lower(full_name), lower('nguyễn')), false)
       OR coalesce(contains(lower(email), lower('nguyễn')), false)
       OR coalesce(contains(lower(company_name), lower('nguyễn')), false))
"""

LEADS_PAGE_SQL = f"""
WITH f AS (SELECT id, {sp.company('company_name')} AS c FROM leads
           WHERE archived_at IS NULL AND industry = 'retail'),
     o AS (SELECT id, c, row_number() OVER (ORDER BY c ASC NULLS LAST, id ASC) AS position FROM f)
SELECT id, position, c AS company_name_normalized, (SELECT count(*) FROM f) AS total
FROM o WHERE position BETWEEN 51 AND 100
"""

IMPORT_HISTORY_SQL = """
SELECT id, CAST(row_number() OVER (ORDER BY created_at DESC NULLS LAST, id ASC) AS INTEGER) AS position,
       filename, source_type, status
FROM import_batches ORDER BY created_at DESC NULLS LAST, id ASC LIMIT 50
"""

LEAD_HISTORY_SQL = """
WITH s AS (SELECT ls.lead_id, ls.created_at, b.filename FROM lead_sources ls
           LEFT JOIN import_batches b ON b.id = ls.import_batch_id),
     agg AS (SELECT lead_id, count(*) AS source_count, min(created_at) AS first_source_at,
                    max(created_at) AS last_source_at,
                    list_sort(list_distinct(list(filename) FILTER (WHERE filename IS NOT NULL))) AS filenames
             FROM s GROUP BY lead_id)
SELECT l.id, coalesce(a.source_count, 0) AS source_count, a.first_source_at, a.last_source_at,
       coalesce(a.filenames, []) AS filenames
FROM leads l LEFT JOIN agg a ON a.lead_id = l.id WHERE l.archived_at IS NULL
"""

CHECK_INVARIANTS_SQL = f"""
SELECT 'email_unique' AS rule, e AS subject FROM (SELECT {sp.email('email')} AS e FROM leads)
  WHERE e IS NOT NULL GROUP BY e HAVING count(*) > 1
UNION ALL
SELECT 'lead_id_unique', id FROM leads WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'pair_unique', h FROM (SELECT {sp.pair_hash('lead_a_id', 'lead_b_id')} AS h FROM dedupe_pairs)
  GROUP BY h HAVING count(*) > 1
UNION ALL
SELECT 'score_unique', lead_id || ':' || kind FROM lead_scores
  WHERE lead_id IS NOT NULL AND kind IS NOT NULL GROUP BY lead_id, kind HAVING count(*) > 1
UNION ALL
SELECT 'source_unique', import_batch_id || ':' || CAST(row_number AS VARCHAR) FROM lead_sources
  WHERE import_batch_id IS NOT NULL AND row_number IS NOT NULL GROUP BY import_batch_id, row_number HAVING count(*) > 1
UNION ALL
SELECT DISTINCT 'merge_target_active', l.id FROM leads l
  WHERE l.merged_into_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM leads t WHERE t.id = l.merged_into_id AND t.archived_at IS NULL)
"""
