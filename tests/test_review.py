"""Pair decisions, merge chains and status changes on small made-up tables."""

import datetime
import json
import random

from pyspark.sql import functions as F

from rostermill.operators import graph, review

T = [datetime.datetime(2026, 5, d) for d in range(1, 20)]
LEADS = "id string, full_name string, status string, archived_at timestamp, merged_into_id string, updated_at timestamp"
PAIRS = ("id string, lead_a_id string, lead_b_id string, decision string, kept_lead_id string, "
         "decided_at timestamp, created_at timestamp")
ACTIONS = ("action_id string, action string, pair_id string, kept_lead_id string, lead_id string, "
           "new_status string, requested_at timestamp")


def test_pointer_chains_cycles_and_dangling(spark):
    leads = spark.createDataFrame([
        ("a", "b"), ("b", "c"), ("c", None), ("d", "c"), ("x", "y"), ("y", "x"), ("u", "missing"), ("e", "a"),
    ], "id string, merged_into_id string")
    got = {r["id"]: (r["final_id"], r["hops"]) for r in review.forward_pointers(leads).collect()}
    assert got == {"a": ("c", 2), "b": ("c", 1), "d": ("c", 1), "e": ("c", 3), "x": (None, None),
                   "y": (None, None), "u": (None, None)}


def test_long_chain_resolves(spark):
    n = 300
    leads = spark.createDataFrame([(f"n{i:04d}", f"n{i + 1:04d}" if i < n else None) for i in range(n + 1)],
                                  "id string, merged_into_id string")
    got = {r["id"]: (r["final_id"], r["hops"]) for r in review.forward_pointers(leads).collect()}
    assert got["n0000"] == (f"n{n:04d}", n)
    assert len(got) == n


def test_connected_components(spark):
    edges = spark.createDataFrame([("b", "a"), ("c", "b"), ("x", "y"), ("a", "b"), ("q", "q")], "src string, dst string")
    got = {r["node"]: r["component"] for r in graph.connected_components(edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "x": "x", "y": "x"}


def _tables(spark):
    leads = spark.createDataFrame([
        ("A", "An", "new", None, None, T[0]), ("B", "Ann", "new", None, None, T[0]), ("C", "Anh", "won", None, None, T[0]),
        ("D", "Old", "new", T[1], "B", T[0]), ("E", "Gone", "new", T[1], None, T[0]),
    ], LEADS)
    pairs = spark.createDataFrame([
        ("p1", "A", "B", "pending", None, None, T[0]), ("p2", "B", "C", "pending", None, None, T[0]),
        ("p3", "A", "C", "not_duplicate", None, T[1], T[0]), ("p4", "B", "E", "pending", None, None, T[0]),
    ], PAIRS)
    actions = spark.createDataFrame([
        ("m1", "merge", "p1", "A", None, None, T[5]),        # B merged into A
        ("m2", "merge", "p2", "B", None, None, T[6]),        # p2 was auto-resolved by m1
        ("n1", "not_duplicate", "p3", None, None, None, T[7]),  # already decided
        ("m3", "merge", "p1", "Z", None, None, T[4]),        # kept lead outside the pair
        ("m4", "merge", "nope", "A", None, None, T[8]),       # unknown pair
        ("m1", "merge", "p1", "A", None, None, T[5]),        # sent twice
        ("s1", "status", None, None, "A", "won", T[2]), ("s2", "status", None, None, "A", "lost", T[3]),
        ("s3", "status", None, None, "C", "Won", T[2]), ("s4", "status", None, None, "E", "new", T[2]),
        ("s5", "status", None, None, "Q", "new", T[2]),
    ], ACTIONS)
    sources = spark.createDataFrame([("s-1", "B", "batch", "csv", 1, T[0]), ("s-2", "D", "batch", "csv", 2, T[0])],
                                    "id string, lead_id string, import_batch_id string, source_type string, "
                                    "row_number long, created_at timestamp")
    return leads, pairs, actions, sources


def test_reject_reasons(spark):
    leads, pairs, actions, _ = _tables(spark)
    got = {r["action_id"]: r["reason"] for r in review.reject_decisions(actions, pairs).collect()}
    assert got == {"m1": "already_decided", "m2": None, "n1": "already_decided", "m3": "kept_not_in_pair",
                   "m4": "not_found"}


def test_apply_decisions_in_order(spark):
    leads, pairs, actions, sources = _tables(spark)
    # without the invalid earliest request m3, m1 is the first request on p1
    actions = actions.filter(F.col("action_id") != "m3")
    r = review.apply_pair_decisions(actions, pairs, leads, sources, F.lit(T[10]))
    pairs_after = {x["id"]: (x["decision"], x["kept_lead_id"]) for x in r.pairs.collect()}
    assert pairs_after["p1"] == ("merged", "A")
    assert pairs_after["p2"] == ("not_duplicate", None)     # auto-resolved: holds loser B
    assert pairs_after["p4"] == ("not_duplicate", None)
    checked = {x["action_id"]: x["reason"] for x in r.checked.collect()}
    assert checked["m2"] == "already_decided"
    leads_after = {x["id"]: (x["archived_at"] is not None, x["merged_into_id"]) for x in r.leads.collect()}
    assert leads_after["B"] == (True, "A")
    assert leads_after["D"] == (True, "A")                  # forwarded from B to A
    src = {x["id"]: x["lead_id"] for x in r.sources.collect()}
    assert src == {"s-1": "A", "s-2": "A"}
    assert {x["action"] for x in r.audit.collect()} >= {"dedupe.merged", "dedupe.auto_not_duplicate"}


def test_status_changes(spark):
    leads, _, actions, _ = _tables(spark)
    r = review.apply_status_changes(actions, leads, F.lit(T[10]))
    got = {x["action_id"]: (x["outcome"], x["status_after"]) for x in r.outcomes.collect()}
    assert got == {"s1": ("superseded", "lost"), "s2": ("applied", "lost"), "s3": ("invalid_status", "won"),
                   "s4": ("not_found", "new"), "s5": ("not_found", None)}
    assert {x["id"]: x["status"] for x in r.leads.collect()}["A"] == "lost"
    audit = r.audit.collect()
    assert len(audit) == 1 and audit[0]["payload"] == '{"from":"new","to":"lost"}'


def test_group_position_matches_window(spark):
    import random

    from pyspark.sql import Window

    from rostermill.operators.frames import with_group_position

    rnd = random.Random(1)
    # made-up rows: one group holds most of them
    rows = [("hot" if rnd.random() < 0.7 else f"g{rnd.randint(0, 9)}", rnd.randint(0, 50), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, t int, k int").repartition(7)
    got = with_group_position(df, ["g"], [F.col("t"), F.col("k")], "pos")
    want = df.withColumn("pos", F.row_number().over(Window.partitionBy("g").orderBy("t", "k")))
    assert sorted(map(tuple, got.select("g", "k", "pos").collect())) == sorted(
        map(tuple, want.select("g", "k", "pos").collect()))


def test_merge_chain_forwards_earlier_losers(spark):
    # made-up leads: B merged into A first, then A merged into C
    leads = spark.createDataFrame([
        ("A", "An", "new", None, None, T[0]), ("B", "Ann", "new", None, None, T[0]), ("C", "Anh", "new", None, None, T[0]),
    ], LEADS)
    pairs = spark.createDataFrame([
        ("p1", "A", "B", "pending", None, None, T[0]), ("p2", "A", "C", "pending", None, None, T[0]),
    ], PAIRS)
    actions = spark.createDataFrame([
        ("m1", "merge", "p1", "A", None, None, T[1]), ("m2", "merge", "p2", "C", None, None, T[2]),
    ], ACTIONS)
    sources = spark.createDataFrame([("s-1", "B", "batch", "csv", 1, T[0])],
                                    "id string, lead_id string, import_batch_id string, source_type string, "
                                    "row_number long, created_at timestamp")
    r = review.apply_pair_decisions(actions, pairs, leads, sources, F.lit(T[5]))
    after = {x["id"]: x["merged_into_id"] for x in r.leads.collect()}
    assert after == {"A": "C", "B": "C", "C": None}
    assert {x["id"]: x["lead_id"] for x in r.sources.collect()} == {"s-1": "C"}


def test_requests_settle_as_if_applied_one_at_a_time(spark):
    # made-up leads and requests, drawn so that many requests depend on each other
    rng = random.Random(7)
    leads = [f"L{i}" for i in range(12)]
    pairs = {f"p{i}": (*rng.sample(leads, 2), rng.choice(["pending"] * 5 + ["merged"])) for i in range(40)}
    requests = []
    for i in range(90):
        pair = rng.choice([*pairs, "unknown"])
        kept = rng.choice([*pairs.get(pair, ("L0",))[:2], *pairs.get(pair, ("L0",))[:2], "L0"])
        merge = rng.random() < 0.6
        requests.append((f"r{i:02d}", "merge" if merge else "not_duplicate", pair, kept if merge else None, None, None,
                         rng.choice(T)))
    state, want, auto = {k: v[2] for k, v in pairs.items()}, {}, {}
    for name, action, pair, kept, _, _, _ in sorted(requests, key=lambda r: (r[6], r[0])):
        if pair not in pairs:
            want[name] = "not_found"
        elif state[pair] != "pending":
            want[name] = "already_decided"
        elif action == "merge" and kept not in pairs[pair][:2]:
            want[name] = "kept_not_in_pair"
        else:
            want[name] = None
            state[pair] = "merged" if action == "merge" else "not_duplicate"
            if action == "merge":
                loser = pairs[pair][pairs[pair][0] == kept]
                for other, (a, b, _) in pairs.items():
                    if state[other] == "pending" and loser in (a, b):
                        state[other] = "not_duplicate"
                        auto.setdefault(pair, []).append(other)
    r = review.apply_pair_decisions(
        spark.createDataFrame(requests, ACTIONS),
        spark.createDataFrame([(k, a, b, d, None, None, T[0]) for k, (a, b, d) in pairs.items()], PAIRS),
        spark.createDataFrame([(x, x, "new", None, None, T[0]) for x in leads], LEADS),
        spark.createDataFrame([], "id string, lead_id string"), F.lit(T[10]))
    assert {x["action_id"]: x["reason"] for x in r.checked.collect()} == want
    assert {x["id"]: x["decision"] for x in r.pairs.collect()} == state
    audit = r.audit.collect()
    merged = [x for x in requests if x[1] == "merge" and want[x[0]] is None]
    assert sum(x["action"] == "dedupe.merged" for x in audit) == 2 * len(merged)
    assert {x["entity_id"]: sorted(json.loads(x["payload"])["pairIds"]) for x in audit
            if x["action"] == "dedupe.auto_not_duplicate"} == {k: sorted(v) for k, v in auto.items()}


def test_reviews_join_no_table_through_the_driver(spark, capsys):
    leads, pairs, actions, *sources = _tables(spark)
    sources = sources[0] if sources else spark.createDataFrame([("s1", "B")], "id string, lead_id string")
    done = review.apply_pair_decisions(actions, pairs, leads, sources, F.lit(T[9]))
    for table in (done.pairs, done.leads, done.sources):
        table.explain()
    assert "Join" in (plans := capsys.readouterr().out) and "Broadcast" not in plans
