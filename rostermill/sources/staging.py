"""The staged-rows table: raw rows persisted per batch before any mapping.

    <path>/rows/v=<n>/batch_id=<id>/   rows of the batches that delivery n brought or changed
    <path>/batches/v=<n>/              those batches with size and digest, written last

A batch delivered again replaces its earlier rows: readers take each batch from the
latest complete delivery that names it. Nothing is deleted or rewritten, a batch that
did not change is not written again, and what a stopped run left half-written is
never read and written anew by the next run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostermill.operators.frames import checkpoint
from rostermill.versions import next_version, versions

STAGED_SCHEMA = "batch_id string, row_number long, raw map<string,string>"
_BATCH_SCHEMA = "batch_id string, n long, digest long"


def _read(spark: SparkSession, path: str, schema: str, done: list[int]) -> DataFrame:
    """Versions ``done`` with their number in column v; ids stay text even if they look like numbers."""
    return spark.read.schema(f"{schema}, v long").option("basePath", path).parquet(*[f"{path}/v={v}" for v in done])


def staged_batches(spark: SparkSession, path: str) -> DataFrame:
    """(batch_id, n, digest, v) of every staged batch as last delivered."""
    done = versions(spark, f"{path}/batches")
    if not done:
        return spark.createDataFrame([], f"{_BATCH_SCHEMA}, v long")
    last = _read(spark, f"{path}/batches", _BATCH_SCHEMA, done).groupBy("batch_id").agg(F.max_by(F.struct("n", "digest", "v"), "v").alias("_b"))
    return last.select("batch_id", "_b.*")


def read_staged(spark: SparkSession, path: str) -> DataFrame:
    """The staged table; empty when nothing was staged yet."""
    done = versions(spark, f"{path}/batches")
    if not done:
        return spark.createDataFrame([], STAGED_SCHEMA)
    rows = _read(spark, f"{path}/rows", STAGED_SCHEMA, done)
    return rows.join(staged_batches(spark, path), ["batch_id", "v"], "left_semi").select("batch_id", "row_number", "raw")


def stage_rows(spark: SparkSession, rows: DataFrame, path: str, batches: DataFrame | None = None) -> None:
    """Stage a delivery of rows; each of its batches replaces what was staged under its id.

    ``batches`` (batch_id) names the batches delivered, which matters for one without rows. Rows are
    range-partitioned on (batch_id, row_number) before writing, so a
    very large batch is written by many tasks and small batches share files.
    """
    rows = rows.select("batch_id", "row_number", "raw").dropDuplicates(["batch_id", "row_number"])
    content = F.xxhash64("row_number", F.sort_array(F.map_entries("raw")))
    given = rows.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(content).alias("digest"))
    if batches is not None:
        given = batches.select("batch_id").distinct().join(given, "batch_id", "left").fillna(0, ["n", "digest"])
    changed = checkpoint(given.join(staged_batches(spark, path), ["batch_id", "n", "digest"], "left_anti"))
    if changed.isEmpty():
        return
    number = max(next_version(spark, f"{path}/{part}") for part in ("rows", "batches"))
    rows.join(changed, "batch_id", "left_semi").repartitionByRange("batch_id", "row_number").write.partitionBy("batch_id").parquet(
        f"{path}/rows/v={number}")
    changed.write.parquet(f"{path}/batches/v={number}")
