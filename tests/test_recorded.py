"""Jobs that write their results: what lies in the state folder equals what they return, and is audited."""

import datetime
import glob
import json
from types import SimpleNamespace

from rostermill.plans import dedupe, files, imports, recorded, reports, scoring
from rostermill.tables import Tables
from rostermill.versions import latest_version


def table(spark, state, name):
    return spark.read.parquet(f"{state}/{name}/v={latest_version(spark, f'{state}/{name}')}")


def events(spark, state):
    return [(r.action, r.entity_id, json.loads(r.payload)) for r in spark.read.parquet(f"{state}/audit").filter("payload is not null").collect()]


def same(a, b):
    return sorted(map(str, a.collect())) == sorted(map(str, b.select(a.columns).collect()))


def test_status_changes_are_stored_and_audited(spark, sf001, scratch):
    found = recorded.change_statuses(spark, sf001, scratch)
    assert same(found, dedupe.status_changes(spark, sf001))
    after = {r.id: r.status for r in table(spark, scratch, "leads").collect()}
    applied = {r.lead_id: r.status_after for r in found.filter("outcome = 'applied'").collect()}
    assert applied and {i: after[i] for i in applied} == applied and len(after) == Tables(spark, sf001).leads.count()
    assert {i: p["to"] for _, i, p in events(spark, scratch)} == applied
    rejected = found.filter("outcome not in ('applied', 'superseded')").count()
    assert table(spark, scratch, "rejected_requests").count() == rejected > 0


def test_reviews_are_stored_and_audited(spark, sf001, scratch):
    pairs = recorded.apply_reviews(spark, sf001, scratch)
    merged = {i for a, i, p in events(spark, scratch) if a == "dedupe.merged" and p["role"] == "archived"}
    gone = {r.id for r in table(spark, scratch, "leads").filter("merged_into_id is not null").collect()}
    before = {r.id for r in Tables(spark, sf001).leads.filter("merged_into_id is not null").collect()}
    assert gone - before and gone - before <= merged <= gone and pairs.count() > 0
    assert table(spark, scratch, "lead_sources").filter("lead_id is null").count() == 0
    settled = recorded.settle_open_pairs(spark, sf001, scratch)
    listed = [x for a, i, p in events(spark, scratch) if a == "dedupe.auto_not_duplicate" and "archivedLeadId" not in p for x in p["pairIds"]]
    assert sorted(listed) == sorted(r.id for r in settled.collect())


def test_imports_rejects_and_exports_are_stored(spark, sf0001, scratch):
    closed = recorded.close_batches(spark, sf0001, f"{scratch}/import")
    assert same(closed, imports.finalized_batches(spark, sf0001))
    people = recorded.import_people(spark, sf0001, f"{scratch}/people")
    assert same(people.drop("id", "created_at"), files.import_people_records(spark, sf0001))
    assert same(recorded.write_rejects(spark, sf0001, scratch), imports.rejected_rows(spark, sf0001))
    lines = recorded.export_leads(spark, sf0001, scratch)
    data = b"".join(open(p, "rb").read() for p in sorted(glob.glob(f"{scratch}/csv/v=1/part-*")))
    assert data.decode() == "﻿" + "".join(r.line + "\r\n" for r in lines.orderBy("line_no").collect())


def test_model_scores_are_cached_for_the_next_run(spark, sf001, scratch):
    t = Tables(spark, sf001)
    first = recorded.run_model_scoring(spark, t, scratch)
    assert same(first.drop("unit"), scoring.model_scoring_run(spark, sf001))
    assert {r["count"] for r in first.filter("unit is not null").groupBy("unit").count().collect()} <= set(range(1, 26))
    scores = table(spark, scratch, "lead_scores")
    assert scores.filter("kind = 'rule'").count() == t.lead_scores.filter("kind = 'rule'").select("lead_id").distinct().count()
    again = recorded.run_model_scoring(spark, SimpleNamespace(
        leads=t.leads, lead_scores=scores, scoring_configs=t.scoring_configs, model_replies=t.model_replies), scratch)
    outcome = {r.lead_id: r.outcome for r in first.collect()}
    assert {r.lead_id: r.outcome for r in again.collect()} == {i: "failed" if x == "failed" else "cached" for i, x in outcome.items()}
    counts = [p for _, _, p in sorted(events(spark, scratch), key=lambda e: e[1])]
    assert [sum(p.values()) for p in counts] == [len(outcome)] * 2 and counts[1]["scored"] == 0


def test_review_log_equals_applying_requests_one_by_one(spark, sf001, scratch):
    t = Tables(spark, sf001)
    pairs = {r.id: r for r in t.dedupe_pairs.collect()}
    state, wanted = {i: r.decision for i, r in pairs.items()}, {}
    requests = {r.action_id: r for r in t.review_actions.filter("action != 'status'").collect()}
    for r in sorted(requests.values(), key=lambda r: (r.requested_at, r.action_id)):
        pair = pairs.get(r.pair_id)
        if not pair or state[r.pair_id] != "pending" or r.action == "merge" and r.kept_lead_id not in (pair.lead_a_id, pair.lead_b_id):
            continue
        state[r.pair_id] = "decided"
        if r.action == "not_duplicate":
            wanted[r.action_id] = [("dedupe.not_duplicate", "dedupe_pair", r.pair_id, None, None)]
            continue
        gone = pair.lead_b_id if r.kept_lead_id == pair.lead_a_id else pair.lead_a_id
        others = sorted(i for i, p in pairs.items() if state[i] == "pending" and gone in (p.lead_a_id, p.lead_b_id))
        state.update(dict.fromkeys(others, "decided"))
        wanted[r.action_id] = [("dedupe.auto_not_duplicate", "dedupe_pair", r.pair_id, None, others)] * bool(others) + [
            ("dedupe.merged", "lead", r.kept_lead_id, "kept", None), ("dedupe.merged", "lead", gone, "archived", None)]
    found = {}
    for r in recorded.log_reviews(spark, sf001, scratch).orderBy("action_id", "event_no").collect():
        found.setdefault(r.action_id, []).append(tuple(r)[2:])
        assert r.event_no == len(found[r.action_id])
    assert found == wanted
    assert {r.action_id for r in table(spark, scratch, "rejected_requests").collect()} == set(requests) - set(wanted)
    assert len(events(spark, scratch)) == sum(map(len, wanted.values()))


def test_funnel_equals_looking_at_every_lead_every_month(spark, sf001):
    t = Tables(spark, sf001)
    done = {r.action_id: r for r in dedupe.status_changes(spark, sf001).filter("outcome in ('applied', 'superseded')").collect()}
    changes = sorted((r.requested_at, r.action_id, r.lead_id, r.new_status) for r in t.review_actions.filter("action = 'status'").distinct().collect()
                     if r.action_id in done)
    month, wanted = changes[0][0].date().replace(day=1), {}
    while month <= changes[-1][0].date():
        after = (month + datetime.timedelta(days=32)).replace(day=1)
        end = datetime.datetime(after.year, after.month, 1)
        now = {r.id: r.status for r in t.leads.collect() if r.created_at < end and (r.archived_at is None or r.archived_at >= end)}
        now |= {lead: status for at, _, lead, status in changes if at < end and lead in now}
        wanted |= {(month, s): list(now.values()).count(s) for s in ("new", "contacted", "qualified", "won", "lost")}
        month = after
    assert {(r.month, r.status): r.leads for r in reports.funnel_by_month(spark, sf001).collect()} == wanted
