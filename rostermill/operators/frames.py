"""Generic DataFrame helpers used by several operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a frame holding at most one row to every row of ``df``.

    The one-row side is broadcast (its size is bounded by construction) and
    joined on a constant key, so ``df`` is not shuffled. With no row the added
    columns are null.
    """
    key = "_one_row_key"
    return df.withColumn(key, F.lit(1)).join(
        F.broadcast(one_row.limit(1).withColumn(key, F.lit(1))), key, "left"
    ).drop(key)


def by_shuffle(df: DataFrame) -> DataFrame:
    """``df`` as a side of joins that meet by shuffle, however small it is.

    Jobs with many joins, or rounds of them, would otherwise pass each table that is just small enough through the driver
    again and again.
    """
    return df.hint("merge")


def with_global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based position in the total order ``order`` without pulling rows into one task.

    The frame is range-sorted across partitions; each row's position is the
    number of rows in earlier partitions (from a per-partition count, one row
    per partition, so its size is bounded by the partition count) plus its
    place inside its own partition. The sorted frame is checkpointed so both
    passes read the same partitioning. ``order`` must be a total order (end
    with a unique key).
    """
    spark = SparkSession.getActiveSession()
    tagged = df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    tagged = checkpoint(tagged, spark)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("_pid", "_first", F.coalesce(before, F.lit(0)).alias("_offset"))
    pos = F.col("_offset") + (F.col("_mid") - F.col("_first")) + 1
    return tagged.join(F.broadcast(offsets), "_pid").withColumn(name, pos.cast("long")).drop(
        "_pid", "_mid", "_first", "_offset"
    )


def checkpoint(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Materialize ``df`` with a reliable checkpoint in the session's checkpoint folder.

    Reliable checkpoints survive the loss of executors (unlike local ones).
    The folder is the one the cluster names in ``spark.checkpoint.dir``.
    """
    from rostermill.session import require_checkpoint_dir

    require_checkpoint_dir(spark or SparkSession.getActiveSession())
    return df.checkpoint(eager=True)


def with_group_position(df: DataFrame, group: list[str], order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based position within each group, in ``order``, without sorting a group in one task.

    The frame is range-sorted on (group, order), so one group may span many
    partitions and its rows are contiguous inside each. Counting rows per
    (group, partition) gives a small table; a running sum over it, per group
    in partition order, is the offset of each partition's slice, and the
    place inside the slice comes from the row's id within its partition.
    ``order`` must make the order total inside a group (end with a unique key).
    """
    spark = SparkSession.getActiveSession()
    tagged = df.orderBy(*[F.col(g) for g in group], *order).select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    tagged = checkpoint(tagged, spark)
    counts = tagged.groupBy(*group, "_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = F.sum("_n").over(Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(*group, "_pid", "_first", F.coalesce(before, F.lit(0)).alias("_offset"))
    pos = F.col("_offset") + (F.col("_mid") - F.col("_first")) + 1
    return tagged.join(offsets, [*group, "_pid"]).withColumn(name, pos.cast("long")).drop(
        "_pid", "_mid", "_first", "_offset"
    )
