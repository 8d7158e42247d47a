"""Normalization and validation of mapped staged rows, and per-batch counts.

Everything here is a narrow projection of the mapped rows (no shuffle) except
the per-batch aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rostermill.functions.contact import normalize_email, parse_company_size, phone_valid
from rostermill.functions.text import ellipsize, normalize_company, normalize_person_name, sort_name_tokens

NORMALIZED_COLUMNS = (
    "batch_id", "row_number", "email", "email_normalized", "full_name", "full_name_normalized",
    "full_name_sorted", "company_name", "company_name_normalized", "title", "industry",
    "company_size", "phone",
)


def normalize_rows(mapped: DataFrame) -> DataFrame:
    """Apply every normalizer to mapped rows: email key, name forms, company form, head count.

    Extra columns of ``mapped`` (such as ``raw``) are carried along; ``phone_valid``
    and the raw company size text are added as well.
    """
    name_norm = normalize_person_name(F.col("full_name"))
    return mapped.select(
        "*",
        normalize_email(F.col("email")).alias("email_normalized"),
        name_norm.alias("full_name_normalized"),
        sort_name_tokens(name_norm).alias("full_name_sorted"),
        normalize_company(F.col("company_name")).alias("company_name_normalized"),
        phone_valid(F.col("phone")).alias("phone_valid"),
    ).withColumnRenamed("company_size", "company_size_text").withColumn(
        "company_size", parse_company_size(F.col("company_size_text"))
    )


def validate_rows(normalized: DataFrame) -> DataFrame:
    """Add ``error_code`` and ``validation_error``.

    'invalid_email' when an email is present but does not normalize; else
    'empty_row' when email, name and company are all blank. Blankness tests the
    mapped values, not the normalized ones, so a name of '!!!' passes. A bad
    phone, a bad size or a missing email alone are not errors.
    """
    code = (
        F.when(F.col("email").isNotNull() & F.col("email_normalized").isNull(), F.lit("invalid_email"))
        .when(
            F.col("email").isNull() & F.col("full_name").isNull() & F.col("company_name").isNull(),
            F.lit("empty_row"),
        )
    )
    message = (
        F.when(code == "invalid_email", F.concat(F.lit("Invalid email: "), ellipsize(F.col("email"))))
        .when(code == "empty_row", F.lit("Row has no email, name or company"))
    )
    return normalized.withColumn("error_code", code).withColumn("validation_error", message)


def batch_counts(validated: DataFrame) -> DataFrame:
    """total, valid and error rows per batch (partial aggregation: batch skew is harmless)."""
    return validated.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("error_code").isNull()).alias("valid_rows"),
        F.count_if(F.col("error_code").isNotNull()).alias("error_rows"),
    )


def error_report(validated: DataFrame, limit: int = 100) -> DataFrame:
    """The ``limit`` invalid rows with the smallest row numbers per batch, ascending.

    ``row_number() <= limit`` is planned with a per-partition group limit before
    the shuffle, so even a batch holding most rows sends at most ``limit`` rows
    per map task to the final window.
    """
    w = Window.partitionBy("batch_id").orderBy("row_number")
    return (
        validated.filter(F.col("error_code").isNotNull())
        .select("batch_id", "row_number", "error_code", "validation_error")
        .withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") <= limit)
        .drop("_rank")
    )


def reject_rows(validated: DataFrame) -> DataFrame:
    """Every invalid row with its raw map and reason, to be fixed and imported again."""
    return validated.filter(F.col("error_code").isNotNull()).select(
        "batch_id", "row_number", "raw", "error_code", "validation_error"
    )


def raw_entries(staged: DataFrame) -> DataFrame:
    """One row per (batch, row, header) entry of the raw maps of distinct staged rows."""
    return staged.dropDuplicates(["batch_id", "row_number"]).select(
        "batch_id", "row_number", F.explode("raw").alias("header", "cell")
    )
