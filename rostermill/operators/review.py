"""Reviewer requests applied in bulk: pair decisions, merges and lead status changes.

Requests arrive as a table. They are validated set-wise (unknown pair, decided
pair, kept lead outside the pair, repeated request) and applied as joins on
the lead and pair snapshots, producing new snapshots plus audit rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostermill.operators.audit import audit_rows
from rostermill.operators.frames import by_shuffle, checkpoint, with_group_position
from rostermill.operators.graph import resolve_pointers
from rostermill.operators.listing import STATUS_ORDER, active

PAIR_ACTIONS = ("merge", "not_duplicate")
#: Pair ids listed in one audit row; a merge that resolves more gets several rows.
PAIRS_PER_AUDIT_ROW = 1000


def pair_requests(actions: DataFrame) -> DataFrame:
    """Merge and not-duplicate requests, one per action id."""
    return actions.filter(F.col("action").isin(*PAIR_ACTIONS)).dropDuplicates(["action_id"])


def _checked_alone(actions: DataFrame, pairs: DataFrame) -> DataFrame:
    """Each pair request with the reason to reject it whatever else was requested."""
    p = pairs.dropDuplicates(["id"]).select(
        F.col("id").alias("pair_id"), "lead_a_id", "lead_b_id", F.col("decision").alias("_pair_decision")
    )
    kept_ok = F.col("kept_lead_id").isNotNull() & (
        (F.col("kept_lead_id") == F.col("lead_a_id")) | (F.col("kept_lead_id") == F.col("lead_b_id"))
    )
    reason = (
        F.when(F.col("lead_a_id").isNull(), F.lit("not_found"))
        .when(F.col("_pair_decision") != "pending", F.lit("already_decided"))
        .when((F.col("action") == "merge") & ~kept_ok, F.lit("kept_not_in_pair"))
    )
    return pair_requests(actions).join(by_shuffle(p), "pair_id", "left").select(
        "action_id", "pair_id", reason.alias("reason"), "action", "kept_lead_id", "requested_at",
        "lead_a_id", "lead_b_id",
    )


def reject_decisions(actions: DataFrame, pairs: DataFrame) -> DataFrame:
    """Each pair request with its reject reason (null when acceptable).

    First that applies: unknown pair -> 'not_found'; pair not pending ->
    'already_decided'; merge keeping a lead outside the pair ->
    'kept_not_in_pair'; an earlier request (requested_at, then action_id) on
    the same pair -> 'already_decided'.
    """
    checked = _checked_alone(actions, pairs)
    first = checked.groupBy("pair_id").agg(F.min(F.struct("requested_at", "action_id")).alias("_first"))
    late = F.when(F.col("_first.action_id") != F.col("action_id"), F.lit("already_decided"))
    return checked.join(first, "pair_id", "left").withColumn("reason", F.coalesce("reason", late)).select(checked.columns)


def settle_in_order(checked: DataFrame) -> DataFrame:
    """Reject requests that an earlier accepted one overtakes, as if all were applied one at a time.

    A request is overtaken by an accepted request on the same pair, or by an
    accepted merge that archives a lead of its pair. Each round accepts every open request
    without an earlier open one that could overtake it, then rejects those
    that the accepted ones overtake. The earliest open request is always
    accepted, so this ends; rounds follow the longest chain of requests that depend on each other.
    """
    loser = F.when(F.col("action") == "merge", F.when(F.col("kept_lead_id") == F.col("lead_a_id"), F.col("lead_b_id"))
                   .otherwise(F.col("lead_a_id")))
    columns = (F.struct("requested_at", "action_id").alias("me"), "pair_id", "lead_a_id", "lead_b_id",
               loser.alias("loser"))
    left = checkpoint(checked.filter(F.col("reason").isNull()).select(*columns))
    settled = None

    def with_earliest(requests: DataFrame, among: DataFrame) -> DataFrame:
        """Add the earliest request in ``among`` that decides the pair or archives one of its leads."""
        lost = among.filter(F.col("loser").isNotNull()).groupBy("loser").agg(F.min("me").alias("_at"))
        side = lambda c: by_shuffle(lost.select(F.col("loser").alias(c), F.col("_at").alias(f"_{c}")))
        same = among.groupBy("pair_id").agg(F.min("me").alias("_pair"))
        return (requests.join(by_shuffle(same), "pair_id", "left").join(side("lead_a_id"), "lead_a_id", "left")
                .join(side("lead_b_id"), "lead_b_id", "left")
                .select(*requests.columns, F.least("_pair", "_lead_a_id", "_lead_b_id").alias("earliest")))

    while left.limit(1).count():
        tried = checkpoint(with_earliest(left, left))
        accepted = tried.filter(F.col("me") <= F.col("earliest")).drop("earliest")
        settled = accepted if settled is None else settled.unionByName(accepted)
        waiting = tried.filter(F.col("me") > F.col("earliest")).drop("earliest")
        left = checkpoint(with_earliest(waiting, accepted).filter(
            F.col("earliest").isNull() | (F.col("me") < F.col("earliest"))).drop("earliest"))
    if settled is None:
        return checked
    # a decided pair is the first thing noticed, also where the request keeps a lead outside the pair
    wrong = with_earliest(checked.filter("reason = 'kept_not_in_pair'").select(*columns), settled).filter(
        F.col("earliest").isNull() | (F.col("me") < F.col("earliest")))
    own = settled.withColumn("_own", F.lit(None).cast("string")).unionByName(
        wrong.drop("earliest").withColumn("_own", F.lit("kept_not_in_pair"))).select("me.action_id", "_own", F.lit(True).alias("_known"))
    reason = F.when(F.col("reason") == "not_found", "not_found").when(F.col("_known"), F.col("_own")).otherwise("already_decided")
    return checked.join(by_shuffle(own), "action_id", "left").withColumn("reason", reason).select(checked.columns)


def settled_requests(actions: DataFrame, pairs: DataFrame) -> DataFrame:
    """Every pair request with its reject reason, null if accepted, as applying them one at a time gives it."""
    return settle_in_order(_checked_alone(actions, pairs))


def accepted_merges(checked: DataFrame) -> DataFrame:
    """Accepted merge requests with their losing lead."""
    m = checked.filter(F.col("reason").isNull() & (F.col("action") == "merge"))
    loser = F.when(F.col("kept_lead_id") == F.col("lead_a_id"), F.col("lead_b_id")).otherwise(F.col("lead_a_id"))
    return m.withColumn("loser_id", loser)


def auto_resolved(merges: DataFrame, pairs: DataFrame) -> DataFrame:
    """Pending pairs holding a merge loser become not_duplicate, credited to the earliest such merge.

    The merged pairs themselves are excluded. Returns (id, resolved_by, decision).
    """
    pending = pairs.dropDuplicates(["id"]).filter(F.col("decision") == "pending").join(
        by_shuffle(merges.select(F.col("pair_id").alias("id"))), "id", "left_anti"
    )
    losers = by_shuffle(merges.select("loser_id", F.struct("requested_at", "action_id").alias("_m")))
    on_a = pending.join(losers.withColumnRenamed("loser_id", "lead_a_id"), "lead_a_id")
    on_b = pending.join(losers.withColumnRenamed("loser_id", "lead_b_id"), "lead_b_id")
    hits = on_a.select("id", "_m").unionByName(on_b.select("id", "_m"))
    return hits.groupBy("id").agg(F.min("_m").alias("_m")).select(
        "id", F.col("_m.action_id").alias("resolved_by"), F.lit("not_duplicate").alias("decision")
    )


def forward_pointers(leads: DataFrame) -> DataFrame:
    """(id, final_id, hops) for every lead with a merge pointer; null for cycles and dangling ids."""
    return resolve_pointers(leads, "id", "merged_into_id")


def repoint_sources(sources: DataFrame, pointers: DataFrame) -> DataFrame:
    """Provenance rows moved to the lead at the end of their lead's merge chain."""
    p = pointers.select(F.col("id").alias("lead_id"), "final_id")
    return sources.join(by_shuffle(p), "lead_id", "left").withColumn(
        "lead_id_after", F.coalesce(F.col("final_id"), F.col("lead_id"))
    ).drop("final_id")


@dataclass
class ReviewResult:
    checked: DataFrame
    pairs: DataFrame
    leads: DataFrame
    sources: DataFrame
    audit: DataFrame


def apply_pair_decisions(actions: DataFrame, pairs: DataFrame, leads: DataFrame, sources: DataFrame,
                         now: Column) -> ReviewResult:
    """Apply accepted merge and not-duplicate requests in request order.

    The result is that of applying requests one at a time: a request on a pair
    that an earlier accepted request decided, or that an earlier accepted merge
    auto-resolved (the pair holds its loser), is rejected as already decided,
    and a rejected request stops no later one. Losers are archived and point at
    the kept lead; every pointer chain is then resolved to its active end, so
    leads merged earlier into a loser follow it; provenance moves with it;
    other pending pairs of a loser become not_duplicate.
    """
    checked = settled_requests(actions, pairs)
    merges = accepted_merges(checked)
    nots = checked.filter(F.col("reason").isNull() & (F.col("action") == "not_duplicate"))
    auto = auto_resolved(merges, pairs).join(by_shuffle(merges.select(F.col("pair_id").alias("id"))), "id", "left_anti")
    auto = auto.join(by_shuffle(nots.select(F.col("pair_id").alias("id"))), "id", "left_anti")

    decided = (
        merges.select(F.col("pair_id").alias("id"), F.lit("merged").alias("_d"), F.col("kept_lead_id").alias("_k"),
                      F.col("requested_at").alias("_t"))
        .unionByName(nots.select(F.col("pair_id").alias("id"), F.lit("not_duplicate").alias("_d"),
                                 F.lit(None).cast("string").alias("_k"), F.col("requested_at").alias("_t")))
        .unionByName(auto.select("id", F.lit("not_duplicate").alias("_d"), F.lit(None).cast("string").alias("_k"),
                                 now.alias("_t")))
    )
    new_pairs = pairs.dropDuplicates(["id"]).join(by_shuffle(decided), "id", "left").select(
        "id", "lead_a_id", "lead_b_id",
        F.coalesce(F.col("_d"), F.col("decision")).alias("decision"),
        F.when(F.col("_d").isNotNull(), F.col("_k")).otherwise(F.col("kept_lead_id")).alias("kept_lead_id"),
        F.coalesce(F.col("_t"), F.col("decided_at")).alias("decided_at"),
        "created_at",
    )

    lost = merges.groupBy("loser_id").agg(F.min_by("kept_lead_id", F.struct("requested_at", "action_id")).alias("_k"),
                                           F.min("requested_at").alias("_t"))
    stepped = leads.join(by_shuffle(lost.withColumnRenamed("loser_id", "id")), "id", "left").select(
        *[c for c in leads.columns if c not in ("archived_at", "merged_into_id", "updated_at")],
        F.coalesce(F.col("archived_at"), F.col("_t")).alias("archived_at"),
        F.coalesce(F.col("_k"), F.col("merged_into_id")).alias("merged_into_id"),
        F.when(F.col("_k").isNotNull(), now).otherwise(F.col("updated_at")).alias("updated_at"),
    )
    pointers = forward_pointers(stepped)
    new_leads = stepped.join(by_shuffle(pointers.select("id", "final_id")), "id", "left").withColumn(
        "merged_into_id", F.coalesce(F.col("final_id"), F.col("merged_into_id"))
    ).drop("final_id").select(*leads.columns)
    new_sources = repoint_sources(sources, pointers).withColumn("lead_id", F.col("lead_id_after")).drop(
        "lead_id_after").select(*sources.columns)

    def merged_row(lead: str, role: str, other: str, name: str) -> DataFrame:
        return audit_rows(merges, "lead", lead, "dedupe.merged", F.struct(
            F.lit(role).alias("role"), F.col("pair_id").alias("pairId"), F.col(other).alias(name)), F.col("requested_at"))

    merged_audit = merged_row("kept_lead_id", "kept", "loser_id", "archivedLeadId").unionByName(
        merged_row("loser_id", "archived", "kept_lead_id", "keptLeadId"))
    not_audit = audit_rows(nots, "dedupe_pair", "pair_id", "dedupe.not_duplicate",
                           F.struct(F.col("action_id").alias("actionId")), F.col("requested_at"))
    resolved = with_group_position(auto, ["resolved_by"], [F.col("id")]).groupBy(
        "resolved_by", F.floor((F.col("position") - 1) / PAIRS_PER_AUDIT_ROW)).agg(
        F.array_sort(F.collect_list("id")).alias("pairIds"))
    auto_audit = audit_rows(
        resolved.join(by_shuffle(merges.select(F.col("action_id").alias("resolved_by"), "pair_id", "loser_id")), "resolved_by"),
        "dedupe_pair", "pair_id", "dedupe.auto_not_duplicate",
        F.struct(F.lit("lead archived by merge").alias("reason"), F.col("loser_id").alias("archivedLeadId"), "pairIds"), now)
    audit = merged_audit.unionByName(not_audit).unionByName(auto_audit)
    return ReviewResult(checked, new_pairs, new_leads, new_sources, audit)


def review_events(checked: DataFrame, pairs: DataFrame) -> DataFrame:
    """What each accepted request of ``checked`` did, as applying requests one at a time would log it.

    A merge first settles the other pending pairs of the lead that it archives (one event that lists them), then logs the kept
    and the archived lead. ``checked`` must be settled in order. Returns
    (action_id, event_no, action, entity, entity_id, role, resolved_pair_ids).
    """
    merges = accepted_merges(checked)
    nots = checked.filter(F.col("reason").isNull() & (F.col("action") == "not_duplicate"))
    decided = merges.select(F.col("pair_id").alias("id")).unionByName(nots.select(F.col("pair_id").alias("id")))
    settled = auto_resolved(merges, pairs).join(decided, "id", "left_anti").groupBy(F.col("resolved_by").alias("action_id")).agg(
        F.sort_array(F.collect_list("id")).alias("_others"))

    def event(action: str, entity: str, entity_id: str, role: str | None = None, resolved: Column | None = None) -> Column:
        return F.struct(F.lit(action).alias("action"), F.lit(entity).alias("entity"), F.col(entity_id).alias("entity_id"),
                        F.lit(role).cast("string").alias("role"),
                        (F.lit(None).cast("array<string>") if resolved is None else resolved).alias("resolved_pair_ids"))

    of_merge = F.array(
        F.when(F.col("_others").isNotNull(), event("dedupe.auto_not_duplicate", "dedupe_pair", "pair_id", None, F.col("_others"))),
        event("dedupe.merged", "lead", "kept_lead_id", "kept"), event("dedupe.merged", "lead", "loser_id", "archived"))
    logged = merges.join(settled, "action_id", "left").select("action_id", F.array_compact(of_merge).alias("_e")).unionByName(
        nots.select("action_id", F.array(event("dedupe.not_duplicate", "dedupe_pair", "pair_id")).alias("_e")))
    return logged.select("action_id", F.posexplode("_e").alias("_n", "_e")).select(
        "action_id", (F.col("_n") + 1).cast("int").alias("event_no"), "_e.*")


# ---------------------------------------------------------------- lead status


def status_requests(actions: DataFrame) -> DataFrame:
    return actions.filter(F.col("action") == "status").dropDuplicates(["action_id"])


@dataclass
class StatusResult:
    outcomes: DataFrame
    leads: DataFrame
    audit: DataFrame


def apply_status_changes(actions: DataFrame, leads: DataFrame, now: Column) -> StatusResult:
    """Apply status requests: per lead the latest acceptable request wins.

    'invalid_status' for a value outside the five statuses (case counts);
    'not_found' for an unknown or archived lead; among accepted requests of a
    lead the latest (requested_at, then action_id) is 'applied', the others
    'superseded'. Any status may follow any other.
    """
    req = status_requests(actions)
    lead_state = leads.dropDuplicates(["id"]).select(
        F.col("id").alias("lead_id"), F.col("status").alias("_old"), F.col("archived_at").isNull().alias("_active")
    )
    j = req.join(lead_state, "lead_id", "left")
    base = (
        F.when(~F.coalesce(F.col("new_status").isin(*STATUS_ORDER), F.lit(False)), F.lit("invalid_status"))
        .when(~F.coalesce(F.col("_active"), F.lit(False)), F.lit("not_found"))
    )
    j = j.withColumn("_base", base)
    winners = j.filter(F.col("_base").isNull()).groupBy("lead_id").agg(
        F.max(F.struct("requested_at", "action_id")).alias("_w"),
        F.max_by("new_status", F.struct("requested_at", "action_id")).alias("_new"),
    )
    j = j.join(winners, "lead_id", "left")
    outcome = F.coalesce(
        F.col("_base"),
        F.when(F.col("_w.action_id") == F.col("action_id"), F.lit("applied")).otherwise(F.lit("superseded")),
    )
    outcomes = j.select(
        "action_id", "lead_id", outcome.alias("outcome"),
        F.coalesce(F.col("_new"), F.col("_old")).alias("status_after"),
        F.col("_old").alias("status_before"), "new_status", "requested_at",
    )
    applied = outcomes.filter(F.col("outcome") == "applied")
    new_leads = leads.join(
        applied.select(F.col("lead_id").alias("id"), F.col("new_status").alias("_ns")), "id", "left"
    ).select(
        *[c for c in leads.columns if c not in ("status", "updated_at")],
        F.coalesce(F.col("_ns"), F.col("status")).alias("status"),
        F.when(F.col("_ns").isNotNull(), now).otherwise(F.col("updated_at")).alias("updated_at"),
    ).select(*leads.columns)
    audit = audit_rows(
        applied, "lead", "lead_id", "lead.status_changed",
        F.struct(F.col("status_before").alias("from"), F.col("new_status").alias("to")), F.col("requested_at"),
    )
    return StatusResult(outcomes, new_leads, audit)


def active_ids(leads: DataFrame) -> DataFrame:
    return active(leads).select("id")
