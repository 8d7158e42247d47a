"""Near-duplicate detection: an exact trigram set-similarity join and the pair table.

Comparing every pair of leads is quadratic. Instead, each item keeps only a
*prefix* of its trigram set: its grams ordered by ascending global frequency,
the first ``n - ceil(t * n) + 1`` of them. Two sets with Jaccard similarity at
least ``t`` always share a gram within their prefixes, so an equi-join on
prefix grams finds every qualifying pair (no false negatives); candidates are
then verified with the exact ratio. Rare grams come first, so prefixes avoid
the frequent grams of common family names and the join stays selective. The
trigram alphabet is [a-z0-9 ], so the gram-frequency table has at most 37^3
rows and is broadcast with a proven size bound.

For the lead scan, a pair must reach 0.55 on names *and* 0.20 on companies
(the weakest bounds of both tiers): similar names are found first, and
companies are compared only inside a pair of similar names, as
``rostermill.operators.blocks`` does.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rostermill.functions.hashing import pair_hash
from rostermill.functions.text import normalize_company, normalize_person_name, sort_name_tokens
from rostermill.functions.trigram import (
    TIER1_NAME,
    candidate_tier,
    jaccard,
    prefix_length,
    trigrams,
)
from rostermill.operators.blocks import count_pairs, count_pairs_by_lead, list_pairs
from rostermill.operators.frames import attach_row, checkpoint
from rostermill.operators.listing import active

NAME_BOUND = TIER1_NAME        # lowest name bound of any tier


def lead_match_forms(leads: DataFrame, *kept: str) -> DataFrame:
    """Active leads with sorted name, normalized company and the ``kept`` columns; leads missing a name or company are dropped."""
    return (
        active(leads)
        .select(
            "id",
            sort_name_tokens(normalize_person_name(F.col("full_name"))).alias("full_name_sorted"),
            normalize_company(F.col("company_name")).alias("company_name_normalized"),
            *kept,
        )
        .filter(F.col("full_name_sorted").isNotNull() & F.col("company_name_normalized").isNotNull())
    )


def gram_sets(items: DataFrame, key: str, text: str) -> DataFrame:
    """(key, _g): the trigram set of each item, computed once and checkpointed (it is read three times)."""
    g = items.select(key, trigrams(F.col(text)).alias("_g")).filter(F.size("_g") > 0)
    return checkpoint(g)


def gram_frequency(grams: DataFrame) -> DataFrame:
    """(_gram, _f): how many items have each gram; at most as many rows as the trigram alphabet allows."""
    return grams.select(F.explode("_g").alias("_gram")).groupBy("_gram").agg(F.count(F.lit(1)).alias("_f"))


def gram_prefix(grams: DataFrame, key: str, bound: tuple[int, int], tag: str, freq: DataFrame | None = None) -> DataFrame:
    """(key, _n_<tag>, _pos_<tag>, _gram_<tag>): the prefix grams of each item with their 0-based rank.

    Grams are ranked by ascending global frequency (then text); the frequency
    table is broadcast, its size bounded by the trigram alphabet. Items ranked by the same ``freq`` can be compared,
    whenever they were; grams that it does not list come first.
    """
    exploded = grams.select(key, F.size("_g").alias("_n"), F.explode("_g").alias("_gram"))
    ranked = exploded.join(F.broadcast(gram_frequency(grams) if freq is None else freq), "_gram", "left").fillna(0, ["_f"])
    per_item = ranked.groupBy(key, "_n").agg(
        F.array_sort(F.collect_list(F.struct("_f", "_gram"))).alias("_sorted")
    )
    prefix = per_item.select(
        key,
        F.col("_n").alias(f"_n_{tag}"),
        F.posexplode(F.slice("_sorted", 1, prefix_length(F.col("_n"), bound))).alias(f"_pos_{tag}", "_p"),
    )
    return prefix.select(key, f"_n_{tag}", f"_pos_{tag}", F.col("_p._gram").alias(f"_gram_{tag}"))


def _length_ok(na: Column, nb: Column, bound: tuple[int, int]) -> Column:
    """Size filter implied by Jaccard >= t: t*|A| <= |B| <= |A|/t (integer form)."""
    num, den = bound
    return (nb * den >= na * num) & (nb * num <= na * den)


def _position_ok(na: Column, pa: Column, nb: Column, pb: Column, bound: tuple[int, int]) -> Column:
    """Positional filter: the overlap still reachable from this shared prefix gram must meet the bound.

    Jaccard >= t needs an overlap of at least ceil(t / (1 + t) * (|A| + |B|)).
    When the joined gram is the first gram the two sets share (in the global
    order), the overlap is at most min(|A| - pa, |B| - pb); a qualifying pair
    always keeps the row of its first shared gram, so the filter is exact.
    """
    num, den = bound
    need = F.floor((num * (na + nb) + (num + den - 1)) / (num + den))
    return F.least(na - pa, nb - pb) >= need


def _verified(cand: DataFrame, grams: DataFrame, key: str) -> DataFrame:
    ga = grams.select(F.col(key).alias("_a"), F.col("_g").alias("_ga"))
    gb = grams.select(F.col(key).alias("_b"), F.col("_g").alias("_gb"))
    return cand.join(ga, "_a").join(gb, "_b").withColumn("_sim", jaccard(F.col("_ga"), F.col("_gb")))


def _prefix_matches(a: DataFrame, b: DataFrame, bound: tuple[int, int], order_ok: Column) -> DataFrame:
    """Distinct (_a, _b) of items in two prefix tables (key _t, tag x) that may reach the bound."""
    side = lambda df, t: df.select(F.col("_t").alias(f"_{t}"), F.col("_n_x").alias(f"_n{t}"), F.col("_pos_x").alias(f"_p{t}"),
                                   F.col("_gram_x").alias("_gram"))
    sizes = F.col("_na"), F.col("_nb")
    return (side(a, "a").join(side(b, "b"), "_gram")
            .filter(order_ok & _length_ok(*sizes, bound) & _position_ok(sizes[0], F.col("_pa"), sizes[1], F.col("_pb"), bound))
            .select("_a", "_b").distinct())


def _similar(cand: DataFrame, grams: DataFrame, bound: tuple[int, int]) -> DataFrame:
    num, den = bound
    return _verified(cand, grams, "_t").filter(F.col("_sim") * den >= F.lit(num) - 1e-9)


def similar_text_pairs(texts: DataFrame, text: str = "text", bound: tuple[int, int] = NAME_BOUND) -> DataFrame:
    """All pairs a < b of distinct texts with trigram similarity >= bound, exactly.

    Returns (text_a, text_b, similarity).
    """
    distinct = texts.select(F.col(text).alias("_t")).filter(F.col("_t").isNotNull()).distinct()
    grams = gram_sets(distinct, "_t", "_t")
    prefix = gram_prefix(grams, "_t", bound, "x")
    cand = _prefix_matches(prefix, prefix, bound, F.col("_a") < F.col("_b"))
    return _similar(cand, grams, bound).select(
        F.col("_a").alias(f"{text}_a"), F.col("_b").alias(f"{text}_b"), F.col("_sim").alias("similarity"))


def names_like(probe: DataFrame, prefix: DataFrame, freq: DataFrame, bound: tuple[int, int] = NAME_BOUND) -> DataFrame:
    """(name_a, name_b, name_similarity): every name of ``probe`` (_t) with all names in ``prefix`` that resemble it, itself included.

    ``prefix`` holds rows of ``gram_prefix`` (key _t, tag x) ranked by ``freq``. Its names are not compared with each other.
    """
    own = probe.select("_t").distinct()
    cand = checkpoint(_prefix_matches(gram_prefix(gram_sets(own, "_t", "_t"), "_t", bound, "x", freq), prefix, bound,
                                      F.col("_a") != F.col("_b")))
    met = cand.select(F.explode(F.array("_a", "_b")).alias("_t")).distinct()
    found = _similar(cand, gram_sets(met, "_t", "_t"), bound).select("_a", "_b", "_sim")
    return found.unionByName(own.select(F.col("_t").alias("_a"), F.col("_t").alias("_b"), F.lit(1.0).alias("_sim"))).toDF(
        "name_a", "name_b", "name_similarity")


def _names_near(own: DataFrame, names: DataFrame) -> DataFrame:
    """``names_like`` for the names in ``own`` among distinct ``names`` (_t) that are in no index yet."""
    grams = gram_sets(names, "_t", "_t")
    freq = gram_frequency(grams)
    return checkpoint(names_like(own, gram_prefix(grams, "_t", NAME_BOUND, "x", freq), freq))


def scan_pairs(leads: DataFrame, scope: DataFrame | None = None, known: DataFrame | None = None) -> DataFrame:
    """Candidate pairs of active leads (lead_a_id < lead_b_id) with similarities and tier.

    With ``scope`` (a frame with a lead_id column), only pairs holding at least one
    scoped lead are returned, and only scoped leads are compared with all others. Pairs in ``known`` are left out.
    """
    return list_pairs(*scanned_names(leads, scope), known)


def scanned_names(leads: DataFrame, scope: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """What the pairs of a scan follow from: leads as (lead_id, name, company, scoped), and similar names.

    These are (name_a, name_b, name_similarity), each name also with itself; with ``scope``, a is a name of a scoped lead.
    """
    forms = lead_match_forms(leads).toDF("lead_id", "name", "company")
    if scope is None:
        forms = checkpoint(forms.withColumn("scoped", F.lit(True)))
        names = forms.select(F.col("name").alias("_t")).distinct()
        same = names.select(F.col("_t").alias("_t_a"), F.col("_t").alias("_t_b"), F.lit(1.0).alias("similarity"))
        return forms, checkpoint(similar_text_pairs(names, "_t", NAME_BOUND).unionByName(same).toDF("name_a", "name_b", "name_similarity"))
    forms = checkpoint(forms.join(scope.select("lead_id", F.lit(True).alias("scoped")).distinct(), "lead_id", "left").fillna(False, ["scoped"]))
    texts = forms.select(F.col("name").alias("_t"), "scoped").distinct()
    names = _names_near(texts.filter("scoped"), texts.select("_t").distinct())
    return forms.join(names.select(F.col("name_b").alias("name")).distinct(), "name", "left_semi"), names


class PairGroups(NamedTuple):
    """What pairs of leads follow from: far fewer rows than pairs where many leads share names and companies.

    ``leads`` has (lead_id, name, company, scoped) and ``names`` (name_a, name_b, name_similarity), in any order and each name
    with itself. Two leads pair, at least one of them scoped, if the two similarities of their names and companies meet a tier.
    Companies are compared only where pairs are listed or counted: those that meet in similar names come near all pairs of companies.
    """

    leads: DataFrame
    names: DataFrame


def scan_groups(leads: DataFrame, scope: DataFrame) -> PairGroups:
    """The pairs of ``scan_pairs``, not listed one by one; ``listed_pairs`` does that."""
    return PairGroups(*scanned_names(leads, scope))


def listed_pairs(groups: PairGroups, wanted: DataFrame | None = None, known: DataFrame | None = None,
                 kept: tuple[str, ...] = ()) -> DataFrame:
    """A row per pair, as ``scan_pairs`` gives them; with ``wanted`` (lead_id), only the pairs of these leads.

    ``known`` and ``kept`` are as for ``list_pairs``.
    """
    leads = groups.leads if wanted is None else groups.leads.join(
        wanted.select("lead_id", F.lit(True).alias("wanted")).distinct(), "lead_id", "left").fillna(False, ["wanted"])
    return list_pairs(leads, groups.names, known, kept)


def pair_counts(groups: PairGroups) -> DataFrame:
    """(lead_id, pairs): in how many pairs each lead stands, counted company by company and not pair by pair."""
    return count_pairs_by_lead(groups.leads, groups.names)


def new_pairs(found: DataFrame, existing: DataFrame) -> DataFrame:
    """Found pairs whose hash is on no existing row (any decision), as pending rows."""
    known = existing.select(pair_hash(F.col("lead_a_id"), F.col("lead_b_id")).alias("pair_hash")).distinct()
    return as_pending(found).join(known, "pair_hash", "left_anti")


def as_pending(found: DataFrame) -> DataFrame:
    """Found pairs with their hash, as pending rows."""
    return found.withColumns({"pair_hash": pair_hash(F.col("lead_a_id"), F.col("lead_b_id")), "decision": F.lit("pending")})


def append_pairs(leads: DataFrame, existing: DataFrame) -> DataFrame:
    """The pair table after adding the unseen pairs of a full scan as pending; ``added`` marks new rows."""
    old = existing.dropDuplicates().select(
        pair_hash(F.col("lead_a_id"), F.col("lead_b_id")).alias("pair_hash"),
        "lead_a_id", "lead_b_id", "decision", F.lit(0).alias("added"),
    )
    return old.unionByName(as_pending(scan_pairs(leads, known=existing)).select(
        "pair_hash", "lead_a_id", "lead_b_id", "decision", F.lit(1).alias("added")))


def stored_pair_similarities(pairs: DataFrame, leads: DataFrame) -> DataFrame:
    """Name and company similarity of every distinct stored pair whose two leads exist."""
    forms = leads.select(
        "id",
        sort_name_tokens(normalize_person_name(F.col("full_name"))).alias("_name"),
        normalize_company(F.col("company_name")).alias("_comp"),
    )
    fa = forms.select(F.col("id").alias("lead_a_id"), F.col("_name").alias("_na"), F.col("_comp").alias("_ca"))
    fb = forms.select(F.col("id").alias("lead_b_id"), F.col("_name").alias("_nb"), F.col("_comp").alias("_cb"))
    p = pairs.select("lead_a_id", "lead_b_id").distinct().join(fa, "lead_a_id").join(fb, "lead_b_id")
    return p.select(
        "lead_a_id",
        "lead_b_id",
        jaccard(trigrams(F.col("_na")), trigrams(F.col("_nb"))).alias("name_similarity"),
        jaccard(trigrams(F.col("_ca")), trigrams(F.col("_cb"))).alias("company_similarity"),
    )


def review_queue(pairs: DataFrame, leads: DataFrame, sources: DataFrame, scores_side: DataFrame,
                 decision: str = "pending", page_no: int = 1, size: int = 20) -> DataFrame:
    """One page of pairs in a decision state with both leads, source counts and scores, newest first.

    The page (at most 50 rows) is cut first; the follow-up joins only touch
    the page's lead ids. ``total`` counts all qualifying pairs.
    """
    size = max(1, min(size, 50))
    p = pairs.dropDuplicates(["id"]).filter(F.col("decision") == decision)
    if decision == "pending":
        act = active(leads).select("id")
        p = p.join(act.withColumnRenamed("id", "lead_a_id"), "lead_a_id", "left_semi").join(
            act.withColumnRenamed("id", "lead_b_id"), "lead_b_id", "left_semi")
    order = [F.col("created_at").desc_nulls_last(), F.col("id").asc()]
    top = p.orderBy(*order).limit(page_no * size)
    pg = top.withColumn("_pos", F.row_number().over(Window.orderBy(*order))).filter(
        F.col("_pos") > (page_no - 1) * size)
    ids = pg.select(F.col("lead_a_id").alias("lead_id")).unionByName(pg.select(F.col("lead_b_id").alias("lead_id")))
    ids = ids.distinct()
    src = sources.join(F.broadcast(ids), "lead_id", "left_semi").groupBy("lead_id").agg(
        F.count(F.lit(1)).alias("_sources"))
    names = leads.select(F.col("id").alias("lead_id"), "full_name").join(F.broadcast(ids), "lead_id", "left_semi")
    sc = scores_side.join(F.broadcast(ids), "lead_id", "left_semi")
    info = names.join(src, "lead_id", "left").join(sc, "lead_id", "left")

    def side(prefix: str) -> DataFrame:
        return info.select(
            F.col("lead_id").alias(f"lead_{prefix}_id"),
            F.col("full_name").alias(f"{prefix}_full_name"),
            F.coalesce(F.col("_sources"), F.lit(0)).cast("long").alias(f"{prefix}_sources"),
            F.col("rule_score").alias(f"{prefix}_rule_score"),
            F.col("ai_score").alias(f"{prefix}_ai_score"),
        )

    total = p.agg(F.count(F.lit(1)).alias("total"))
    out = pg.join(side("a"), "lead_a_id", "left").join(side("b"), "lead_b_id", "left")
    out = attach_row(out, total)
    return out.select(
        "id", "lead_a_id", "lead_b_id", "a_full_name", "b_full_name", "a_sources", "b_sources",
        "a_rule_score", "b_rule_score", "a_ai_score", "b_ai_score", "total",
    )
