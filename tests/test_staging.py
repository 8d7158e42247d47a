"""Batches staged again, person records in several deliveries, and the whole chain; rows are made up for the tests."""

import datetime

import pytest

from rostermill.plans import chain
from rostermill.sources import staging
from rostermill.versions import versions

SCORES = ("lead_id string, kind string, score int, reason string, input_hash string, model string, status string, "
          "error string, scored_at timestamp, updated_at timestamp")


def test_a_batch_staged_again_replaces_its_rows(spark, scratch, monkeypatch):
    def deliver(rows, *also):
        df = spark.createDataFrame([(b, i + 1, {"A": x}) for b, cells in rows.items() for i, x in enumerate(cells)], staging.STAGED_SCHEMA)
        staging.stage_rows(spark, df, scratch, spark.createDataFrame([(b,) for b in [*rows, *also]], "batch_id string"))

    staged = lambda: {(r.batch_id, r.row_number): r.raw["A"] for r in staging.read_staged(spark, scratch).collect()}
    assert staged() == {}
    deliver({"7": ["x", "y", None], "07": ["z"], "8": ["w"]})
    first = {("7", 1): "x", ("7", 2): "y", ("7", 3): None, ("07", 1): "z", ("8", 1): "w"}
    assert staged() == first
    deliver({"7": ["x", "y", None]})
    assert versions(spark, f"{scratch}/rows") == [1]  # nothing changed, nothing written
    # a stopped run wrote rows but not the list of its batches
    spark.createDataFrame([("8", 1, {"A": "half"})], staging.STAGED_SCHEMA).write.partitionBy("batch_id").parquet(f"{scratch}/rows/v=2")
    assert staged() == first
    deliver({"7": ["y"]}, "8")
    assert staged() == {("7", 1): "y", ("07", 1): "z"}
    assert {r.batch_id for r in spark.read.parquet(f"{scratch}/batches/v=3").collect()} == {"7", "8"}
