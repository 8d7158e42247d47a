"""The whole chain as one run: import, near-duplicate scan, rule scoring.

    <state>/runs/<n>/       everything that run n wrote (see ``rostermill.plans.jobs``)
    <state>/manifest/v=<n>/ written last: the runs and table versions that belong together

Readers open the store through the latest manifest, so they see all of a run or none of
it. A run that was stopped is taken up again in its folder by the next call.
"""

from __future__ import annotations

from functools import reduce
from types import SimpleNamespace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rostermill.functions.hashing import uuid_from_text
from rostermill.operators import pairs, rules, scoring
from rostermill.operators.audit import audit_rows
from rostermill.operators.listing import active, latest_score_rows
from rostermill.plans.common import run_time
from rostermill.plans.files import run_folder
from rostermill.plans.jobs import StoppedAfter, append_new, imported_pairs, run_import, stored_groups
from rostermill.tables import Tables
from rostermill.versions import latest_version, next_version

#: Written whole in every run; the store has the latest.
_SNAPSHOTS = ("leads", "batches", "lead_scores", "pair_counts")


def _frames(spark: SparkSession, tables: Tables | SimpleNamespace, runs: list[str], latest: dict[str, str]) -> SimpleNamespace:
    store = {name: getattr(tables, name) for name in ("leads", "lead_scores", "import_batches", "scoring_configs", "lead_sources")}
    store["pair_counts"] = spark.createDataFrame([], "lead_id string, pairs long")
    for name, path in latest.items():
        store["import_batches" if name == "batches" else name] = spark.read.parquet(path)
    for run in runs:
        store["lead_sources"] = store["lead_sources"].unionByName(spark.read.parquet(f"{run}/lead_sources"), allowMissingColumns=True)
    store["known_pairs"] = tables.dedupe_pairs
    store["dedupe_pairs"] = tables.dedupe_pairs.unionByName(imported_pairs(spark, tables, *runs), allowMissingColumns=True)
    return SimpleNamespace(**store)


def open_store(spark: SparkSession, tables: Tables | SimpleNamespace, state_dir: str) -> SimpleNamespace:
    """The lead store as the last finished run left it, or the starting ``tables``.

    New batches of ``tables`` join the store's as they are. ``runs`` names the runs it is made of, ``pair_counts`` says in
    how many pairs that they found each lead stands, and ``known_pairs`` has those of ``tables``.
    """
    done = latest_version(spark, f"{state_dir}/manifest")
    if not done:
        return SimpleNamespace(**vars(_frames(spark, tables, [], {})), runs=[])
    row = spark.read.parquet(f"{state_dir}/manifest/v={done}").first()
    store = _frames(spark, tables, row.runs, {name: row[name] for name in _SNAPSHOTS})
    added = tables.import_batches.join(store.import_batches.select("id"), "id", "left_anti")
    store.import_batches = store.import_batches.unionByName(added, allowMissingColumns=True)
    return SimpleNamespace(**vars(store), runs=list(row.runs))


def import_scan_score(spark: SparkSession, tables: Tables | SimpleNamespace, state_dir: str, now: Column | None = None,
                      stop_after: str | None = None) -> None:
    """Import the waiting batches, flag near duplicates of what came in, and score all active leads by rules.

    ``tables`` has the staged import_rows and the starting store. ``stop_after`` names a step of the import, or
    ``scores``, after which the run stops (to exercise restarts).
    """
    ts = run_time(now)
    before = open_store(spark, tables, state_dir)
    run = f"{state_dir}/runs/{len(before.runs) + 1}"
    closed = latest_version(spark, f"{run}/batches")  # a run stopped after its import goes on from there
    if not closed:
        before.import_rows = tables.import_rows
        run_import(spark, before, run, now, stop_after)
    latest = {name: f"{run}/{name}/v={latest_version(spark, f'{run}/{name}')}" for name in ("leads", "batches")}
    leads = spark.read.parquet(latest["leads"])
    score = rules.compile_rules(rules.latest_valid_rules(tables.scoring_configs), rules.lead_columns())
    latest["lead_scores"] = f"{run}/lead_scores/v={next_version(spark, f'{run}/lead_scores')}"
    scoring.replace_by_key(before.lead_scores, scoring.rule_score_rows(leads, score, ts)).write.parquet(latest["lead_scores"])
    latest["pair_counts"] = f"{run}/pair_counts/v={next_version(spark, f'{run}/pair_counts')}"
    found_pairs(spark, leads, tables.dedupe_pairs, [*before.runs, run]).write.parquet(latest["pair_counts"])
    ends = spark.read.parquet(latest["pair_counts"]).unionByName(before.pair_counts.withColumn("pairs", -F.col("pairs")))
    for action, count in (("dedupe.scanned", ends.agg((F.coalesce(F.sum("pairs"), F.lit(0)) / 2).cast("long").alias("count"))),
                          ("scoring.rules_scored", active(leads).agg(F.count(F.lit(1)).alias("count")))):
        append_new(spark, audit_rows(count, action.split(".")[0], "count", action, F.struct("count"), ts).withColumn(
            "audit_id", uuid_from_text(F.lit(f"{action}:{run}"))), f"{run}/audit", ["audit_id"])
    if stop_after == "scores":
        raise StoppedAfter("scores")
    manifest = f"{state_dir}/manifest"
    spark.createDataFrame([([*before.runs, run], *(latest[name] for name in _SNAPSHOTS))], "runs array<string>, " + ", ".join(
        f"{name} string" for name in _SNAPSHOTS)).coalesce(1).write.parquet(f"{manifest}/v={next_version(spark, manifest)}")


def _ends(rows: DataFrame) -> DataFrame:
    """(lead_id, other): each lead of distinct pairs with the other one."""
    two = rows.filter("lead_a_id != lead_b_id").select(F.least("lead_a_id", "lead_b_id").alias("a"), F.greatest("lead_a_id", "lead_b_id").alias("b"))
    return two.distinct().select(F.explode(F.array(F.struct(F.col("a").alias("lead_id"), F.col("b").alias("other")),
                                                   F.struct(F.col("b").alias("lead_id"), F.col("a").alias("other")))).alias("_e")).select("_e.*")


def found_pairs(spark: SparkSession, leads: DataFrame, known: DataFrame, runs: list[str]) -> DataFrame:
    """(lead_id, pairs): in how many pairs of active ``leads`` that the imports of ``runs`` found each lead stands, those in
    ``known`` left out."""
    groups = [g for run in runs for g in stored_groups(spark, run)]
    if not groups:
        return spark.createDataFrame([], "lead_id string, pairs long")
    of = lambda part: reduce(DataFrame.unionByName, [getattr(g, part) for g in groups])
    came = of("leads").filter("scoped").select("lead_id", "scoped").distinct()
    forms = pairs.lead_match_forms(leads).toDF("lead_id", "name", "company").dropDuplicates(["lead_id"])
    counts = pairs.pair_counts(pairs.PairGroups(forms.join(came, "lead_id", "left").fillna(False, ["scoped"]), of("names")))
    again = pairs.stored_pair_similarities(known, active(leads)).filter(
        pairs.candidate_tier(F.col("name_similarity"), F.col("company_similarity")).isNotNull())
    by_either = came.select(F.col("lead_id").alias("other"), F.lit(True).alias("_other"))
    again = _ends(again).join(came, "lead_id", "left").join(by_either, "other", "left").filter("scoped or _other")
    return counts.unionByName(again.select("lead_id", F.lit(-1).cast("long").alias("pairs"))).groupBy("lead_id").agg(
        F.sum("pairs").alias("pairs")).filter("pairs > 0")


def lead_list(store: SimpleNamespace, known: DataFrame) -> DataFrame:
    """Active leads with rule score, whether they are missing in ``known`` (id), and their number of open duplicates."""
    leads = active(store.leads)
    earlier = _ends(store.known_pairs.filter("decision = 'pending'")).join(
        leads.select(F.col("id").alias("other")), "other", "left_semi").select("lead_id", F.lit(1).cast("long").alias("pairs"))
    duplicates = earlier.unionByName(store.pair_counts).groupBy(F.col("lead_id").alias("id")).agg(F.sum("pairs").alias("open_duplicates"))
    scores = latest_score_rows(store.lead_scores.filter("kind = 'rule'"), ("score",)).select(
        F.col("lead_id").alias("id"), F.col("score").alias("rule_score"))
    old = known.select("id", F.lit(False).alias("is_new")).distinct()
    return leads.join(scores, "id", "left").join(old, "id", "left").join(duplicates, "id", "left").select(
        "email_normalized", "full_name", "company_name", "status", "rule_score", F.coalesce("is_new", F.lit(True)).alias("is_new"),
        F.coalesce("open_duplicates", F.lit(0)).cast("long").alias("open_duplicates"))


def refreshed_leads(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Run the whole chain and return the refreshed lead list."""
    tables, state = Tables(spark, tables_dir), state_dir or run_folder(spark, "chain-state")
    known = open_store(spark, tables, state).leads
    import_scan_score(spark, tables, state)
    return lead_list(open_store(spark, tables, state), known)
