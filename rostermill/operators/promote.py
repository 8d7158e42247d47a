"""Promotion of validated staged rows into the lead store.

Batches are applied in order, each seeing the leads the previous one left.
Because an upsert only fills blank columns, applying batches one after another
equals taking, per email and per column, the first non-null value in the order
(existing lead, batch 1, batch 2, ...). That turns the sequential loop into one
partially aggregated ``groupBy(email_normalized)`` and one join with the lead
store, whatever the number of batches, and map-side combining keeps a hot
shared mailbox cheap.

Ids of new leads are hashes (of the email, or of batch and row for rows
without email), so a job that is stopped and run again writes the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostermill.functions.contact import normalize_email
from rostermill.functions.hashing import email_lead_id, row_lead_id, source_id

VALUE_COLUMNS = ("email", "full_name", "company_name", "title", "industry", "company_size", "phone")
LEAD_COLUMNS = (
    "id", "email", "email_normalized", "full_name", "company_name", "title", "industry",
    "company_size", "phone", "status", "archived_at", "merged_into_id", "created_at", "updated_at",
)


def valid_rows(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("error_code").isNull())


def last_row_per_email(validated: DataFrame) -> DataFrame:
    """Per (batch, normalized email), the valid row with the highest row number, values untouched.

    ``max_by`` aggregates partially on the map side, so an address repeated on
    a large share of rows does not gather its rows in one task.
    """
    rows = valid_rows(validated).filter(F.col("email_normalized").isNotNull())
    kept = rows.groupBy("batch_id", "email_normalized").agg(
        F.max_by(F.struct("row_number", *VALUE_COLUMNS), "row_number").alias("_k")
    )
    return kept.select("batch_id", "email_normalized", "_k.*")


def leads_with_email_key(leads: DataFrame) -> DataFrame:
    return leads.withColumn("email_normalized", normalize_email(F.col("email")))


def _first_non_null(col: str) -> Column:
    """First non-null value of ``col`` in ``_ord`` order (struct min compares _ord first)."""
    return F.min(F.when(F.col(col).isNotNull(), F.struct(F.col("_ord"), F.col(col).alias("v")))).getField("v")


def incoming_by_email(kept: DataFrame, batch_order: DataFrame) -> DataFrame:
    """Fold the kept rows of all batches per email: first non-null value per column in batch order.

    ``batch_order`` has (batch_id, _ord). Also returns ``_first_ord`` (the
    batch that brings the email first).
    """
    k = kept.join(batch_order, "batch_id")
    return k.groupBy("email_normalized").agg(
        F.min("_ord").alias("_first_ord"),
        *[_first_non_null(c).alias(c) for c in VALUE_COLUMNS],
    )


def upsert_leads(leads: DataFrame, incoming: DataFrame, now: Column) -> DataFrame:
    """Leads with an email after the upsert: known emails fill blanks, new emails insert as 'new'.

    Known emails (archived leads included) keep id, status, archive fields and
    created_at; every column is old-if-not-null-else-new and updated_at moves to
    ``now`` even when nothing changed. Leads without an email key are not returned.
    Returns the lead columns plus ``_existed`` (email was in the store before).
    """
    old = leads_with_email_key(leads).filter(F.col("email_normalized").isNotNull())
    o = old.alias("o")
    n = incoming.alias("n")
    j = o.join(n, F.col("o.email_normalized") == F.col("n.email_normalized"), "full_outer")
    existed = F.col("o.id").isNotNull()
    matched = existed & F.col("n.email_normalized").isNotNull()
    key = F.coalesce(F.col("o.email_normalized"), F.col("n.email_normalized"))
    cols = [
        F.when(existed, F.col("o.id")).otherwise(email_lead_id(key)).alias("id"),
        *[F.coalesce(F.col(f"o.{c}"), F.col(f"n.{c}")).alias(c) for c in VALUE_COLUMNS],
        key.alias("email_normalized"),
        F.when(existed, F.col("o.status")).otherwise(F.lit("new")).alias("status"),
        F.col("o.archived_at").alias("archived_at"),
        F.col("o.merged_into_id").alias("merged_into_id"),
        F.when(existed, F.col("o.created_at")).otherwise(now).alias("created_at"),
        F.when(matched | ~existed, now).otherwise(F.col("o.updated_at")).alias("updated_at"),
        existed.alias("_existed"),
        matched.alias("_matched"),
    ]
    return j.select(*cols)


def no_email_leads(validated: DataFrame, leads: DataFrame, now: Column) -> DataFrame:
    """One new lead per valid row without an email, id fixed by (batch, row); existing ids are skipped."""
    rows = valid_rows(validated).filter(F.col("email_normalized").isNull())
    new = rows.select(
        row_lead_id(F.col("batch_id"), F.col("row_number")).alias("id"),
        "batch_id",
        "row_number",
        *VALUE_COLUMNS,
        F.lit(None).cast("string").alias("email_normalized"),
        F.lit("new").alias("status"),
        F.lit(None).cast("timestamp").alias("archived_at"),
        F.lit(None).cast("string").alias("merged_into_id"),
        now.alias("created_at"),
        now.alias("updated_at"),
    )
    return new.join(leads.select("id"), "id", "left_anti")


def lead_targets(upserted: DataFrame) -> DataFrame:
    """(email_normalized, lead_id, _existed): the lead that rows with an email belong to."""
    return upserted.select("email_normalized", F.coalesce(F.col("merged_into_id"), F.col("id")).alias("lead_id"), "_existed")


def resolve_lead_ids(validated: DataFrame, upserted: DataFrame) -> DataFrame:
    """Lead of every valid emailed row: the merge target when the lead was merged, else the lead.

    One pointer step only; a merged person is not revived. ``existing_lead_id``
    is set when the email was in the store before the job.
    """
    rows = valid_rows(validated).filter(F.col("email_normalized").isNotNull()).select(
        "batch_id", "row_number", "email_normalized"
    )
    return rows.join(lead_targets(upserted), "email_normalized", "left").select(
        "batch_id",
        "row_number",
        "lead_id",
        F.when(F.col("_existed"), F.col("lead_id")).alias("existing_lead_id"),
    )


def new_sources(validated: DataFrame, upserted: DataFrame, batches: DataFrame,
                sources: DataFrame, now: Column) -> DataFrame:
    """Provenance rows for valid rows whose (batch, row) has none yet.

    Emailed rows point at their resolved lead, rows without email at the lead
    created for them. The source type comes from the batch. Rows are read once, with their raw map.
    """
    # rows without email have no lead to look up; keys of their own keep them apart
    no_email = F.col("email_normalized").isNull()
    key = F.when(no_email, F.concat_ws("\u0000", F.lit(""), "batch_id", "row_number")).otherwise(F.col("email_normalized"))
    rows = valid_rows(validated).select("batch_id", "row_number", "raw", key.alias("_key"), no_email.alias("_no_email")).join(
        lead_targets(upserted).withColumnRenamed("email_normalized", "_key"), "_key", "left").withColumn(
        "lead_id", F.when(F.col("_no_email"), row_lead_id(F.col("batch_id"), F.col("row_number"))).otherwise(F.col("lead_id"))).filter(
        "lead_id is not null")
    rows = rows.join(batches.select(F.col("id").alias("batch_id"), "source_type"), "batch_id")
    existing = sources.select(F.col("import_batch_id").alias("batch_id"), "row_number")
    fresh = rows.join(existing, ["batch_id", "row_number"], "left_anti")
    return fresh.select(
        source_id(F.col("batch_id"), F.col("row_number")).alias("id"),
        "lead_id",
        F.col("batch_id").alias("import_batch_id"),
        "source_type",
        "row_number",
        F.col("raw").alias("raw_data"),
        now.alias("created_at"),
    )


def batch_promote_counts(kept: DataFrame, batch_order: DataFrame, leads: DataFrame,
                         no_email: DataFrame) -> DataFrame:
    """Leads inserted and matched by each batch's upsert, batches applied in order.

    A kept email is an update when it was in the store before the job or an
    earlier batch brought it; otherwise an insert. Rows without email that
    became new leads count as inserts.
    """
    k = kept.select("batch_id", "email_normalized").join(batch_order, "batch_id")
    first = k.groupBy("email_normalized").agg(F.min("_ord").alias("_first_ord"))
    known = leads_with_email_key(leads).filter(F.col("email_normalized").isNotNull()).select(
        "email_normalized", F.lit(True).alias("_known")
    ).distinct()
    flagged = k.join(first, "email_normalized").join(known, "email_normalized", "left")
    is_update = F.coalesce(F.col("_known"), F.lit(False)) | (F.col("_ord") > F.col("_first_ord"))
    emailed = flagged.groupBy("batch_id").agg(
        F.count_if(~is_update).alias("_ins"), F.count_if(is_update).alias("updated_leads")
    )
    ne = no_email.groupBy("batch_id").agg(F.count(F.lit(1)).alias("_ne"))
    return emailed.join(ne, "batch_id", "full_outer").select(
        "batch_id",
        (F.coalesce(F.col("_ins"), F.lit(0)) + F.coalesce(F.col("_ne"), F.lit(0))).alias("inserted_leads"),
        F.coalesce(F.col("updated_leads"), F.lit(0)).cast("long").alias("updated_leads"),
    )
