"""Audit rows: one per mutation, with a JSON payload, appended with the data they describe."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AUDIT_COLUMNS = ("entity", "entity_id", "action", "payload", "created_at")


def audit_rows(df: DataFrame, entity: str, id_col: str, action: str, payload: Column | None,
               created_at: Column) -> DataFrame:
    """One audit row per row of ``df``: entity, entity id, action, JSON payload, time."""
    return df.select(
        F.lit(entity).alias("entity"),
        F.col(id_col).cast("string").alias("entity_id"),
        F.lit(action).alias("action"),
        (F.to_json(payload) if payload is not None else F.lit(None).cast("string")).alias("payload"),
        created_at.alias("created_at"),
    )


def last_event(audit: DataFrame, action: str, payload_key: str | None = None) -> DataFrame:
    """Newest event of ``action`` per entity id; with ``payload_key``, that key of the payload as text.

    Ties on created_at are broken by the row's ``seq`` column when present
    (the order in which a job wrote its rows).
    """
    a = audit.filter(F.col("action") == action)
    order = F.struct("created_at", "seq") if "seq" in audit.columns else F.col("created_at")
    best = a.groupBy("entity_id").agg(
        F.max_by(F.struct("created_at", "payload"), order).alias("_e")
    ).select("entity_id", F.col("_e.created_at").alias("created_at"), F.col("_e.payload").alias("payload"))
    if payload_key:
        best = best.withColumn(payload_key, F.get_json_object(F.col("payload"), f"$.{payload_key}"))
    return best
