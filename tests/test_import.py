"""Import laws: sequential fill-the-blanks semantics, idempotency, restart after a stop.

Rows here are made up for the tests.
"""

import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from rostermill.plans import imports
from rostermill.plans.imports import promote_batches

RUN_AT = datetime.datetime(2027, 1, 1, 0, 0, 0)
T0 = datetime.datetime(2026, 1, 1)

LEAD_SCHEMA = ("id string, email string, full_name string, company_name string, title string, industry string, "
               "company_size int, phone string, status string, archived_at timestamp, merged_into_id string, "
               "created_at timestamp, updated_at timestamp")
BATCH_SCHEMA = ("id string, filename string, source_type string, status string, mapping map<string,string>, "
                "error string, created_at timestamp, started_at timestamp, finished_at timestamp")
ROW_SCHEMA = "batch_id string, row_number long, raw map<string,string>, staged_at timestamp"
SOURCE_SCHEMA = "id string, lead_id string, import_batch_id string, source_type string, row_number long, created_at timestamp"
MAP = {"Name": "fullName", "Mail": "email", "Org": "companyName", "Job": "title", "Tel": "phone"}


def r(batch, number, **cells):
    return (batch, number, cells, T0)


def frames(spark):
    leads = spark.createDataFrame([
        ("L1", "Old@Acme.vn", "Old Name", None, None, None, None, None, "qualified", None, None, T0, T0),
        ("L2", None, "No Mail", "Beta", None, None, None, None, "new", None, None, T0, T0),
    ], LEAD_SCHEMA)
    batches = spark.createDataFrame([
        ("B1", "b1.csv", "csv", "pending", MAP, None, datetime.datetime(2026, 2, 1), None, None),
        ("B2", "b2.csv", "csv", "pending", MAP, None, datetime.datetime(2026, 3, 1), None, None),
        ("B0", "b0.csv", "csv", "completed", MAP, None, datetime.datetime(2026, 1, 5), None, None),
    ], BATCH_SCHEMA)
    rows = spark.createDataFrame([
        r("B1", 1, Name="First", Mail="new@x.vn", Org="", Tel="0912345678"),
        r("B1", 2, Name="Second", Mail="NEW@x.vn", Org=None, Job="CEO"),
        r("B1", 3, Name="Filler", Mail="old@acme.vn", Org="Acme Ltd", Job="CFO"),
        r("B1", 4, Name="Nobody", Org="Solo"),
        r("B1", 5, Mail="broken@"),
        r("B2", 1, Name="Later", Mail="new@x.vn", Org="Xco", Job="CTO"),
        r("B2", 2, Name="Late Filler", Mail="old@acme.vn", Org="Other", Tel="0987654321"),
        r("B2", 2, Name="Late Filler", Mail="old@acme.vn", Org="Other", Tel="0987654321"),
    ], ROW_SCHEMA)
    sources = spark.createDataFrame([], SOURCE_SCHEMA)
    return leads, batches, rows, sources


def promote(spark, leads, batches, rows, sources):
    taken = imports.importable_batches(batches)
    return promote_batches(leads, rows, batches, sources, taken, F.lit(RUN_AT))


def test_sequential_fill_blank_semantics(spark):
    leads, batches, rows, sources = frames(spark)
    p = promote(spark, leads, batches, rows, sources)
    after = {r["email_normalized"]: r for r in p.leads_after.collect() if r["email_normalized"]}
    new = after["new@x.vn"]
    # B1 keeps its highest row (2) for new@x.vn; B2 then only fills blanks
    assert new["full_name"] == "Second" and new["title"] == "CEO" and new["company_name"] == "Xco"
    assert new["phone"] is None and new["status"] == "new"
    old = after["old@acme.vn"]
    assert old["id"] == "L1" and old["status"] == "qualified" and old["full_name"] == "Old Name"
    assert old["company_name"] == "Acme Ltd" and old["title"] == "CFO" and old["phone"] == "0987654321"
    counts = {r["batch_id"]: (r["inserted_leads"], r["updated_leads"]) for r in p.counts.collect()}
    assert counts == {"B1": (2, 1), "B2": (0, 2)}
    no_email = {r["full_name"] for r in p.leads_after.collect() if r["email_normalized"] is None}
    assert no_email == {"No Mail", "Nobody"}


def test_import_twice_equals_once(spark):
    leads, batches, rows, sources = frames(spark)
    first = promote(spark, leads, batches, rows, sources)
    once = first.leads_after.drop("updated_at")
    again = promote(spark, first.leads_after.drop("email_normalized"), batches, rows,
                    first.sources.drop("raw_data")).leads_after.drop("updated_at")
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)


def test_resolve_follows_one_merge_pointer(spark):
    leads, batches, rows, sources = frames(spark)
    leads = leads.withColumn("merged_into_id", F.when(F.col("id") == "L1", F.lit("L9")))
    p = promote(spark, leads, batches, rows, sources)
    got = {(r["batch_id"], r["row_number"]): (r["lead_id"], r["existing_lead_id"]) for r in p.resolved.collect()}
    assert got[("B1", 3)] == ("L9", "L9")
    assert got[("B1", 1)][1] is None and got[("B1", 1)][0] == got[("B2", 1)][0]


def test_whole_import_keeps_email_key_unique(spark, sf001):
    out = imports.import_staged_batches(spark, sf001)
    keyed = out.filter(F.col("email_normalized").isNotNull())
    assert keyed.count() == keyed.select("email_normalized").distinct().count()


def test_provenance_reads_the_staged_rows_twice_at_most(spark, scratch, capsys):
    leads, batches, rows, sources = frames(spark)
    rows.write.parquet(f"{scratch}/rows")
    waiting = imports.importable_batches(batches)
    found = imports.promote_batches(leads, spark.read.parquet(f"{scratch}/rows"), batches, sources, waiting, F.lit(RUN_AT)).sources
    found.select("lead_id", "import_batch_id", "row_number").explain()
    reads = [line for line in capsys.readouterr().out.splitlines() if "FileScan" in line]
    assert 0 < len(reads) <= 2  # once to find the leads by email, once for the rows themselves
