"""Results do not depend on how the input is split into partitions."""

from pyspark.sql import functions as F

from rostermill.operators import promote
from rostermill.plans.imports import validated_rows
from rostermill.tables import Tables


def test_kept_rows_independent_of_partitioning(spark, sf0001):
    t = Tables(spark, sf0001)
    base = promote.last_row_per_email(validated_rows(t.import_rows, t.import_batches))
    spread = promote.last_row_per_email(validated_rows(t.import_rows.repartition(13, F.rand(7)), t.import_batches))
    assert sorted(map(tuple, base.collect()), key=str) == sorted(map(tuple, spread.collect()), key=str)


def test_counts_independent_of_partitioning(spark, sf0001):
    from rostermill.operators.staging import batch_counts

    t = Tables(spark, sf0001)
    a = batch_counts(validated_rows(t.import_rows, t.import_batches))
    b = batch_counts(validated_rows(t.import_rows.repartition(5).union(t.import_rows.limit(0)), t.import_batches))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_global_position_matches_window(spark):
    import random

    from pyspark.sql import Window

    from rostermill.operators.frames import with_global_position

    rnd = random.Random(3)
    rows = [(rnd.choice([None, "a", "b", "c"]), rnd.randint(0, 20), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "s string, v int, k int").repartition(9)
    order = [F.col("s").asc_nulls_last(), F.col("v").desc(), F.col("k").asc()]
    got = with_global_position(df, order, "pos")
    want = df.withColumn("pos", F.row_number().over(Window.orderBy(*order)))
    assert sorted(map(tuple, got.select("k", "pos").collect())) == sorted(map(tuple, want.select("k", "pos").collect()))
