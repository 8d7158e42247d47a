"""Withdrawn sources against a plain loop, on a store made up for the test."""

import random
from types import SimpleNamespace

from rostermill.plans.recorded import withdraw_source
from rostermill.versions import latest_version


def store(spark, rng):
    ids = [f"L{i:02}" for i in range(40)]
    leads = [(i, rng.choice([*ids, "unknown"]) if rng.random() < 0.4 else None) for i in ids]
    sources = [(f"S{n}", rng.choice([*ids[:30], "nobody"]), f"B{n % 4}", n, "search" if n % 4 < 2 else "csv") for n in range(40)]
    pairs = [(f"P{n}", *sorted(rng.sample(ids, 2))) for n in range(30)]
    return leads, sources, pairs, SimpleNamespace(
        leads=spark.createDataFrame(leads, "id string, merged_into_id string"),
        lead_sources=spark.createDataFrame(sources, "id string, lead_id string, import_batch_id string, row_number long, source_type string"),
        dedupe_pairs=spark.createDataFrame(pairs, "id string, lead_a_id string, lead_b_id string"),
        lead_scores=spark.createDataFrame([(i, "rule") for i in ids], "lead_id string, kind string"),
        import_batches=spark.createDataFrame([(f"B{n}", "search" if n < 2 else "csv") for n in range(4)], "id string, source_type string"),
        import_rows=spark.createDataFrame([(f"B{n % 4}", n) for n in range(60)], "batch_id string, row_number long"))


def test_leads_that_nothing_else_supplied_go(spark, scratch):
    leads, sources, pairs, tables = store(spark, random.Random(4))
    person = {i: {i} for i, _ in leads}
    for i, into in leads:
        if into in person and person[i] is not person[into]:
            person[i] |= person[into]
            for member in person[i]:
                person[member] = person[i]
    wanted = {}
    for i in person:
        kinds = [kind for _, lead, _, _, kind in sources if lead in person[i]]
        if "search" in kinds:
            wanted[i] = (kinds.count("csv") == 0, kinds.count("csv"))
    found = withdraw_source(spark, tables, "search", scratch)
    assert {r.lead_id: (r.removed, r.sources_left) for r in found.collect()} == wanted and found.count() == len(wanted)
    gone = {i for i, (removed, _) in wanted.items() if removed}
    assert gone and len(gone) < len(wanted)
    after = SimpleNamespace(import_batches=tables.import_batches, **{
        name: spark.read.parquet(f"{scratch}/{name}/v={latest_version(spark, f'{scratch}/{name}')}")
        for name in ("leads", "lead_sources", "dedupe_pairs", "lead_scores", "import_rows")})
    assert {r.id for r in after.leads.collect()} == {r.lead_id for r in after.lead_scores.collect()} == set(person) - gone
    assert {r.id for r in after.dedupe_pairs.collect()} == {p for p, a, b in pairs if not gone & {a, b}}
    assert {r.batch_id for r in after.import_rows.collect()} == {"B2", "B3"}
    assert {r.entity_id for r in spark.read.parquet(f"{scratch}/audit").collect()} == gone
    assert withdraw_source(spark, after, "search", scratch).count() == 0
