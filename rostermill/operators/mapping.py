"""Header mapping: guess, invert, apply, and saved templates.

A batch's mapping is a map header -> lead field. Inverting it gives, per lead
field, the header that feeds it; applying it projects each staged raw row onto
the seven fixed lead fields. All of it is per-batch metadata (one row per batch
or header), joined to the staged rows by batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rostermill.functions.text import blank_to_null, fold_diacritics, js_trim

# Lead fields a header can map to, in the order of their staging columns.
LEAD_FIELDS = ("fullName", "email", "companyName", "title", "industry", "companySize", "phone")
FIELD_COLUMNS = {
    "fullName": "full_name",
    "email": "email",
    "companyName": "company_name",
    "title": "title",
    "industry": "industry",
    "companySize": "company_size",
    "phone": "phone",
}

# Header guessing: the first pattern (in this order) that matches the folded,
# lowercased, trimmed header gives its candidate field.
GUESS_PATTERNS = (
    ("email", r"\be-?mail\b|email|thu dien tu"),
    ("companySize", r"size|employe|headcount|quy mo|nhan su|so nhan vien|so luong nv"),
    ("phone", r"phone|mobile|\btel\b|dien thoai|\bsdt\b|\bs(o|dt)\b|so dien thoai|lien he"),
    ("title", r"title|position|chuc (vu|danh)|\brole\b|job"),
    ("industry", r"industry|nganh|sector|linh vuc|field"),
    ("companyName", r"company|cong ty|\bcty\b|to chuc|organi|employer|doanh nghiep|firm"),
    ("fullName", r"name|ho ten|ho va ten|\bten\b|full|contact|nguoi"),
)


def guess_field(header: F.Column) -> F.Column:
    """Candidate lead field of one header: first matching pattern, or null."""
    h = js_trim(F.lower(fold_diacritics(header)))
    expr = F.lit(None).cast("string")
    for field, pattern in reversed(GUESS_PATTERNS):
        expr = F.when(h.rlike(pattern), F.lit(field)).otherwise(expr)
    return expr


def guess_mapping(headers: DataFrame, file_col: str = "upload_id") -> DataFrame:
    """Guess the field of every header; the first header (by position) claiming a field wins it.

    ``headers`` has one row per (file, position, header). A later header whose
    candidate is already taken gets null: it does not fall through to its next
    pattern. Works for any number of files at once.
    """
    cand = headers.withColumn("_cand", guess_field(F.col("header")))
    w = Window.partitionBy(file_col, "_cand").orderBy("position")
    return cand.withColumn(
        "field", F.when(F.col("_cand").isNotNull() & (F.row_number().over(w) == 1), F.col("_cand"))
    ).select(file_col, "position", "header", "field")


def invert_mapping(batches: DataFrame) -> DataFrame:
    """field -> header per batch, plus one reject row per batch whose mapping is unusable.

    Entries mapped to null are ignored. A batch is rejected when its mapping is
    null ('no_mapping'), holds a field outside the known list
    ('unknown_field:<smallest such field>') or maps no known field
    ('no_mapping'). When several headers map to one field the header that sorts
    first by text wins. Accepted rows have a null ``rejected_reason``; reject
    rows have null field and header.
    """
    entries, known = F.map_entries("mapping"), F.array(*map(F.lit, LEAD_FIELDS))
    header_of = lambda field: F.array_min(F.transform(F.filter(entries, lambda e: e["value"] == field), lambda e: e["key"]))
    unknown = F.array_min(F.filter(F.map_values("mapping"), lambda v: v.isNotNull() & ~F.array_contains(known, v)))
    mapped = F.filter(F.array(*[F.struct(F.lit(f).alias("field"), header_of(f).alias("header")) for f in LEAD_FIELDS]),
                      lambda m: m["header"].isNotNull())
    none = F.array(F.struct(F.lit(None).cast("string").alias("field"), F.lit(None).cast("string").alias("header")))
    checked = batches.select(F.col("id").alias("batch_id"), unknown.alias("_unknown"), mapped.alias("_mapped")).withColumn(
        "rejected_reason",
        F.when(F.col("_unknown").isNotNull(), F.concat(F.lit("unknown_field:"), "_unknown"))
        .when(F.coalesce(F.size("_mapped"), F.lit(0)) <= 0, F.lit("no_mapping")))
    rows = F.explode(F.when(F.col("rejected_reason").isNull(), F.col("_mapped")).otherwise(none))
    return checked.select("batch_id", rows.alias("_row"), "rejected_reason").select(
        "batch_id", "_row.field", "_row.header", "rejected_reason")


def batch_headers(inverted: DataFrame) -> DataFrame:
    """One row per accepted batch with the header of each lead field as columns (null if unmapped)."""
    acc = inverted.filter(F.col("rejected_reason").isNull())
    return acc.groupBy("batch_id").agg(
        *[F.max(F.when(F.col("field") == f, F.col("header"))).alias(f"_h_{c}") for f, c in FIELD_COLUMNS.items()]
    )


def apply_mapping(staged: DataFrame, inverted: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Project staged raw rows of accepted batches onto the seven lead fields.

    Cell = raw value of the field's header, trimmed of all Unicode white space;
    a missing header, missing key, null or blank cell gives null. ``keep`` names
    extra staged columns to carry along (for example ``raw``). Cells are picked before
    copies of a row meet, so raw maps are shuffled only where they are kept. Of copies that
    differ, the one staged last counts, then a fixed one by its content.
    """
    headers = batch_headers(inverted)
    copied = [c for c in keep if c not in ("batch_id", "row_number")]

    def cell(col: str) -> F.Column:
        h = F.col(f"_h_{col}")
        return F.when(h.isNotNull(), blank_to_null(F.try_element_at(F.col("raw"), h)))

    cells = list(FIELD_COLUMNS.values())
    rows = staged.join(headers, "batch_id").select(
        "batch_id", "row_number", *[cell(c).alias(c) for c in cells], *copied,
        (F.col("staged_at") if "staged_at" in staged.columns else F.lit(None).cast("timestamp")).alias("_at"))
    latest = F.struct(F.coalesce("_at", F.timestamp_seconds(F.lit(0))), F.xxhash64(*cells))
    return rows.withColumn("_order", latest).groupBy("batch_id", "row_number").agg(
        *[F.max_by(c, "_order").alias(c) for c in (*cells, *copied)])


def latest_templates(templates: DataFrame) -> DataFrame:
    """Latest saved mapping per template name (names match exactly)."""
    return templates.groupBy("name").agg(F.max_by("mapping", "created_at").alias("mapping"))


def resolve_template_mappings(files: DataFrame, templates: DataFrame, guesses: DataFrame) -> DataFrame:
    """Mapping entries of each file: its named template's latest mapping, else its guesses.

    ``guesses`` is the output of :func:`guess_mapping`. One row per
    (upload_id, header) with field and origin ('template' or 'guess').
    """
    tpl = latest_templates(templates)
    named = files.select("upload_id", "template_name").join(
        tpl, files["template_name"] == tpl["name"], "inner"
    )
    from_template = named.select(
        "upload_id", F.explode("mapping").alias("header", "field")
    ).withColumn("origin", F.lit("template"))
    from_guess = (
        guesses.filter(F.col("field").isNotNull())
        .join(named.select("upload_id"), "upload_id", "left_anti")
        .groupBy("upload_id", "header")
        .agg(F.min_by("field", "position").alias("field"))
        .withColumn("origin", F.lit("guess"))
    )
    return from_template.select("upload_id", "header", "field", "origin").unionByName(from_guess)
