"""Leads that arrive bit by bit are compared as in one full scan. All people and companies here are made up."""

import datetime
import random

from pyspark.sql import functions as F
from test_similarity import make_names

from rostermill.operators import pairs

SCHEMA = "id string, full_name string, company_name string, archived_at timestamp, created_at timestamp"


def people(rng, count=150):
    names, day = [*make_names(50, seed=4), None, "Żółć Quỳnh"], lambda: datetime.datetime(2026, 1, rng.randrange(1, 9))
    companies = ["fpt software", "fpt trading", "sao viet", "sao viet group", "", None]
    return [(f"id{i:03}", rng.choice(names), rng.choice(companies), day() if rng.random() < 0.1 else None, day()) for i in range(count)]


def found(df):
    return {(r.lead_a_id, r.lead_b_id): (round(r.name_similarity, 9), round(r.company_similarity, 9), r.tier) for r in df.collect()}


def test_a_scoped_scan_gives_the_pairs_of_its_leads(spark):
    leads = spark.createDataFrame(people(random.Random(1)), SCHEMA)
    scope = {f"id{i:03}" for i in range(0, 150, 11)}
    whole = found(pairs.scan_pairs(leads))
    part = found(pairs.scan_pairs(leads, leads.filter(F.col("id").isin(list(scope))).select(F.col("id").alias("lead_id"))))
    assert part and part == {p: x for p, x in whole.items() if scope & set(p)}
