"""Near-duplicate and review jobs over a folder of lead-store tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rostermill.functions.hashing import pair_hash
from rostermill.functions.text import normalize_person_name, sort_name_tokens
from rostermill.functions.trigram import candidate_tier, jaccard, trigrams
from rostermill.operators import graph, pairs, review
from rostermill.operators.audit import last_event
from rostermill.operators.listing import active, scores_side_by_side
from rostermill.plans import sqlparts as sp
from rostermill.plans.common import run_time
from rostermill.tables import Tables


def pair_hashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = Tables(spark, tables_dir).dedupe_pairs
    return p.select("id", pair_hash(F.col("lead_a_id"), F.col("lead_b_id")).alias("pair_hash"))


def stored_pair_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return pairs.stored_pair_similarities(t.dedupe_pairs, t.leads)


def stored_pair_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = stored_pair_similarity(spark, tables_dir)
    return s.select("lead_a_id", "lead_b_id",
                    candidate_tier(F.col("name_similarity"), F.col("company_similarity")).alias("tier"))


def active_sorted_names(leads: DataFrame) -> DataFrame:
    return active(leads).select(
        sort_name_tokens(normalize_person_name(F.col("full_name"))).alias("name")
    ).filter(F.col("name").isNotNull())


def similar_name_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of distinct active sorted names with trigram similarity >= 0.55, exactly."""
    names = active_sorted_names(Tables(spark, tables_dir).leads)
    return pairs.similar_text_pairs(names, "name")


def _seeded_hash(seed: int):
    """One member of a family of hash functions over grams (a one-argument lambda for ``transform``)."""
    return lambda x: F.xxhash64(F.lit(seed), x)


def approx_similar_names(spark: SparkSession, tables_dir: str, bands: int = 20, rows: int = 3) -> DataFrame:
    """Near-duplicate name pairs by MinHash banding over trigram sets, verified exactly.

    Each name gets ``bands * rows`` min-hashes of its trigram set; two names
    become candidates when all ``rows`` hashes of some band agree, which
    happens with probability 1 - (1 - J^rows)^bands for Jaccard J (about 0.97
    at the 0.55 bound, 0.02 at J = 0.1). Every candidate is checked with its
    exact similarity, so no false pair is returned; recall grows with
    ``bands``. Work is linear in names times bands, plus the candidates.
    """
    names = active_sorted_names(Tables(spark, tables_dir).leads).distinct()
    g = names.withColumn("_g", trigrams(F.col("name"))).filter(F.size("_g") > 0)
    hashes = [F.array_min(F.transform(F.col("_g"), _seeded_hash(i))) for i in range(bands * rows)]
    band_keys = F.array(*[
        F.xxhash64(F.lit(b), *hashes[b * rows:(b + 1) * rows]) for b in range(bands)
    ])
    keyed = g.select("name", F.posexplode(band_keys).alias("_band", "_key"))
    a = keyed.select(F.col("name").alias("name_a"), "_band", "_key")
    b = keyed.select(F.col("name").alias("name_b"), "_band", "_key")
    cand = a.join(b, ["_band", "_key"]).filter(F.col("name_a") < F.col("name_b")).select("name_a", "name_b").distinct()
    sim = jaccard(trigrams(F.col("name_a")), trigrams(F.col("name_b")))
    return cand.withColumn("similarity", sim).filter(F.col("similarity") >= 0.55 - 1e-9)


def found_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pairs.scan_pairs(Tables(spark, tables_dir).leads)


def scan_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New candidate pairs of active leads, not yet in the pair table, as pending."""
    t = Tables(spark, tables_dir)
    return pairs.as_pending(pairs.scan_pairs(t.leads, known=t.dedupe_pairs)).select(
        "pair_hash", "lead_a_id", "lead_b_id", "name_similarity", "company_similarity", "tier", "decision"
    )


def busiest_batch(sources: DataFrame) -> DataFrame:
    """The batch with the most provenance rows (ties: smallest id), as a one-row frame."""
    return (
        sources.groupBy("import_batch_id").agg(F.count(F.lit(1)).alias("_n"))
        .orderBy(F.col("_n").desc(), F.col("import_batch_id").asc())
        .limit(1)
        .select("import_batch_id")
    )


def batch_scoped_pairs(spark: SparkSession, tables_dir: str, batch_id: str | None = None) -> DataFrame:
    """Candidate pairs touching the leads of one batch (default: the batch with most provenance rows)."""
    t = Tables(spark, tables_dir)
    src = t.lead_sources
    batch = (
        busiest_batch(src) if batch_id is None
        else spark.createDataFrame([(batch_id,)], "import_batch_id string")
    )
    scope = src.join(F.broadcast(batch), "import_batch_id", "left_semi").select("lead_id")
    return pairs.scan_pairs(t.leads, scope)


def insert_new_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return pairs.append_pairs(t.leads, t.dedupe_pairs)


def review_queue(spark: SparkSession, tables_dir: str, decision: str = "pending", page_no: int = 1,
                 size: int = 20) -> DataFrame:
    t = Tables(spark, tables_dir)
    return pairs.review_queue(t.dedupe_pairs, t.leads, t.lead_sources, scores_side_by_side(t.lead_scores),
                              decision, page_no, size)


def merge_forward_pointers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return review.forward_pointers(Tables(spark, tables_dir).leads)


def repoint_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return review.repoint_sources(t.lead_sources, review.forward_pointers(t.leads)).select(
        "id", "lead_id", "lead_id_after")


def reject_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return review.reject_decisions(t.review_actions, t.dedupe_pairs).select("action_id", "pair_id", "reason")


def auto_resolve_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    checked = review.reject_decisions(t.review_actions, t.dedupe_pairs)
    return review.auto_resolved(review.accepted_merges(checked), t.dedupe_pairs)


def apply_review_actions(spark: SparkSession, tables_dir: str, now: Column | None = None) -> DataFrame:
    """The pair table after applying reviewer merge and not-duplicate requests."""
    t = Tables(spark, tables_dir)
    r = review.apply_pair_decisions(t.review_actions, t.dedupe_pairs, t.leads, t.lead_sources, run_time(now))
    return r.pairs


def duplicate_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads linked by pending pairs of active leads, grouped into components named by their smallest id."""
    t = Tables(spark, tables_dir)
    act = active(t.leads).select("id")
    edges = (
        t.dedupe_pairs.filter(F.col("decision") == "pending")
        .join(act.withColumnRenamed("id", "lead_a_id"), "lead_a_id", "left_semi")
        .join(act.withColumnRenamed("id", "lead_b_id"), "lead_b_id", "left_semi")
        .select(F.col("lead_a_id").alias("src"), F.col("lead_b_id").alias("dst"))
    )
    comp = graph.connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("lead_id"), F.col("component").alias("cluster_id"), "cluster_size")


def pair_precision_by_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged share of decided pairs, per candidate tier (0 when the pair meets no tier)."""
    t = Tables(spark, tables_dir)
    decided = t.dedupe_pairs.dropDuplicates().filter(F.col("decision").isin("merged", "not_duplicate"))
    sims = pairs.stored_pair_similarities(decided, t.leads)
    tiers = sims.select("lead_a_id", "lead_b_id", F.coalesce(
        candidate_tier(F.col("name_similarity"), F.col("company_similarity")), F.lit(0)).alias("tier"))
    d = decided.join(tiers, ["lead_a_id", "lead_b_id"])
    return d.groupBy("tier").agg(
        F.count(F.lit(1)).alias("decided"), F.count_if(F.col("decision") == "merged").alias("merged")
    ).withColumn("precision", F.col("merged") / F.col("decided"))


def status_changes(spark: SparkSession, tables_dir: str, now: Column | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    r = review.apply_status_changes(t.review_actions, t.leads, run_time(now))
    return r.outcomes.select("action_id", "lead_id", "outcome", "status_after")


def last_status_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest lead.status_changed event per lead, read back from the audit rows of the status job."""
    t = Tables(spark, tables_dir)
    r = review.apply_status_changes(t.review_actions, t.leads, F.current_timestamp())
    ev = last_event(r.audit, "lead.status_changed", "to")
    return ev.select(F.col("entity_id").alias("lead_id"), "created_at", F.col("to").alias("to_status"))



# ---------------------------------------------------------------- reference SQL (DuckDB)

_FORMS = f"""
forms AS (
  SELECT id, archived_at,
    CASE WHEN {sp.person('full_name')} IS NULL THEN NULL ELSE {sp.sorted_tokens(sp.person('full_name'))} END AS n,
    {sp.company('company_name')} AS c
  FROM leads)"""

PAIR_HASHES_SQL = f"SELECT id, {sp.pair_hash('lead_a_id', 'lead_b_id')} AS pair_hash FROM dedupe_pairs"

STORED_PAIR_SIMILARITY_SQL = f"""
WITH {_FORMS},
p AS (SELECT DISTINCT lead_a_id, lead_b_id FROM dedupe_pairs)
SELECT p.lead_a_id, p.lead_b_id,
  {sp.jaccard(sp.trigram_set('a.n'), sp.trigram_set('b.n'))} AS name_similarity,
  {sp.jaccard(sp.trigram_set('a.c'), sp.trigram_set('b.c'))} AS company_similarity
FROM p JOIN forms a ON a.id = p.lead_a_id JOIN forms b ON b.id = p.lead_b_id
"""

STORED_PAIR_TIERS_SQL = f"""
WITH s AS ({STORED_PAIR_SIMILARITY_SQL})
SELECT lead_a_id, lead_b_id,
  CASE WHEN name_similarity >= 0.55 - 1e-9 AND company_similarity >= 0.3 - 1e-9 THEN 1
       WHEN name_similarity >= 0.9 - 1e-9 AND company_similarity >= 0.2 - 1e-9 THEN 2 END AS tier
FROM s
"""

SIMILAR_NAME_PAIRS_SQL = f"""
WITH {_FORMS},
names AS (SELECT DISTINCT n FROM forms WHERE archived_at IS NULL AND n IS NOT NULL),
g AS (SELECT n, {sp.trigram_set('n')} AS t FROM names),
s AS (SELECT a.n AS name_a, b.n AS name_b, {sp.jaccard('a.t', 'b.t')} AS similarity
      FROM g a JOIN g b ON a.n < b.n)
SELECT * FROM s WHERE similarity >= 0.55 - 1e-9
"""

SCAN_NEAR_DUPLICATES_SQL = f"""
WITH {_FORMS},
act AS (SELECT id, n, c, {sp.trigram_set('n')} AS tn, {sp.trigram_set('c')} AS tc FROM forms
        WHERE archived_at IS NULL AND n IS NOT NULL AND c IS NOT NULL),
s AS (SELECT a.id AS lead_a_id, b.id AS lead_b_id, {sp.jaccard('a.tn', 'b.tn')} AS name_similarity,
             {sp.jaccard('a.tc', 'b.tc')} AS company_similarity
      FROM act a JOIN act b ON a.id < b.id),
t AS (SELECT *, CASE WHEN name_similarity >= 0.55 - 1e-9 AND company_similarity >= 0.3 - 1e-9 THEN 1
                     WHEN name_similarity >= 0.9 - 1e-9 AND company_similarity >= 0.2 - 1e-9 THEN 2 END AS tier
      FROM s),
known AS (SELECT DISTINCT {sp.pair_hash('lead_a_id', 'lead_b_id')} AS h FROM dedupe_pairs)
SELECT {sp.pair_hash('lead_a_id', 'lead_b_id')} AS pair_hash, lead_a_id, lead_b_id, name_similarity,
       company_similarity, tier, 'pending' AS decision
FROM t WHERE tier IS NOT NULL AND {sp.pair_hash('lead_a_id', 'lead_b_id')} NOT IN (SELECT h FROM known)
"""

REJECT_DECISIONS_SQL = """
WITH req AS (SELECT DISTINCT ON (action_id) * FROM review_actions WHERE action IN ('merge', 'not_duplicate')),
p AS (SELECT DISTINCT ON (id) id, lead_a_id, lead_b_id, decision FROM dedupe_pairs),
first AS (SELECT pair_id, arg_min(action_id, (requested_at, action_id)) AS first_id FROM req GROUP BY pair_id)
SELECT r.action_id, r.pair_id,
  CASE WHEN p.id IS NULL THEN 'not_found'
       WHEN p.decision <> 'pending' THEN 'already_decided'
       WHEN r.action = 'merge' AND (r.kept_lead_id IS NULL OR r.kept_lead_id NOT IN (p.lead_a_id, p.lead_b_id))
         THEN 'kept_not_in_pair'
       WHEN f.first_id <> r.action_id THEN 'already_decided' END AS reason
FROM req r LEFT JOIN p ON p.id = r.pair_id LEFT JOIN first f ON f.pair_id = r.pair_id
"""

MERGE_POINTERS_SQL = """
WITH RECURSIVE l AS (SELECT DISTINCT ON (id) id, merged_into_id FROM leads),
walk(start, cur, hops) AS (
  SELECT id, merged_into_id, 1 FROM l WHERE merged_into_id IS NOT NULL
  UNION ALL
  SELECT w.start, l.merged_into_id, w.hops + 1 FROM walk w JOIN l ON l.id = w.cur
  WHERE l.merged_into_id IS NOT NULL AND w.hops <= (SELECT count(*) FROM l)
),
ends AS (
  SELECT w.start, w.cur, w.hops FROM walk w JOIN l ON l.id = w.cur WHERE l.merged_into_id IS NULL
)
SELECT s.id, e.cur AS final_id, CAST(e.hops AS INTEGER) AS hops
FROM l s LEFT JOIN ends e ON e.start = s.id WHERE s.merged_into_id IS NOT NULL
"""

STATUS_CHANGES_SQL = """
WITH req AS (SELECT DISTINCT ON (action_id) * FROM review_actions WHERE action = 'status'),
l AS (SELECT DISTINCT ON (id) id, status, archived_at FROM leads),
j AS (SELECT r.action_id, r.lead_id, r.new_status, r.requested_at, l.status AS old,
        CASE WHEN r.new_status IS NULL OR r.new_status NOT IN ('new', 'contacted', 'qualified', 'won', 'lost')
               THEN 'invalid_status'
             WHEN l.id IS NULL OR l.archived_at IS NOT NULL THEN 'not_found' END AS base
      FROM req r LEFT JOIN l ON l.id = r.lead_id),
w AS (SELECT lead_id, arg_max(action_id, (requested_at, action_id)) AS win,
             arg_max(new_status, (requested_at, action_id)) AS new_status
      FROM j WHERE base IS NULL GROUP BY lead_id)
SELECT j.action_id, j.lead_id,
  coalesce(j.base, CASE WHEN w.win = j.action_id THEN 'applied' ELSE 'superseded' END) AS outcome,
  coalesce(w.new_status, j.old) AS status_after
FROM j LEFT JOIN w ON w.lead_id = j.lead_id
"""

LAST_STATUS_EVENT_SQL = f"""
WITH o AS ({STATUS_CHANGES_SQL}),
r AS (SELECT DISTINCT ON (action_id) action_id, requested_at FROM review_actions)
SELECT o.lead_id, r.requested_at AS created_at, o.status_after AS to_status
FROM o JOIN r USING (action_id) WHERE o.outcome = 'applied'
"""

AUTO_RESOLVE_SQL = f"""
WITH rd AS ({REJECT_DECISIONS_SQL}),
ra AS (SELECT DISTINCT ON (action_id) * FROM review_actions),
p AS (SELECT DISTINCT ON (id) * FROM dedupe_pairs),
m AS (SELECT rd.action_id, rd.pair_id, ra.requested_at,
             CASE WHEN ra.kept_lead_id = p.lead_a_id THEN p.lead_b_id ELSE p.lead_a_id END AS loser
      FROM rd JOIN ra USING (action_id) JOIN p ON p.id = rd.pair_id
      WHERE rd.reason IS NULL AND ra.action = 'merge')
SELECT q.id, arg_min(m.action_id, (m.requested_at, m.action_id)) AS resolved_by, 'not_duplicate' AS decision
FROM p q JOIN m ON m.loser IN (q.lead_a_id, q.lead_b_id)
WHERE q.decision = 'pending' AND q.id NOT IN (SELECT pair_id FROM m)
GROUP BY q.id
"""


def pair_decision_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs per decision state, as the review screen's tabs count them.

    Pending pairs count only when both leads are still active (others cannot
    be reviewed); decided pairs always count. Copies of a pair row count once.
    """
    t = Tables(spark, tables_dir)
    p = t.dedupe_pairs.dropDuplicates(["id"])
    act = active(t.leads).select("id")
    pending = (
        p.filter(F.col("decision") == "pending")
        .join(act.withColumnRenamed("id", "lead_a_id"), "lead_a_id", "left_semi")
        .join(act.withColumnRenamed("id", "lead_b_id"), "lead_b_id", "left_semi")
    )
    rows = pending.unionByName(p.filter(F.col("decision") != "pending"))
    return rows.groupBy("decision").agg(F.count(F.lit(1)).alias("pairs"))


PAIR_DECISION_COUNTS_SQL = """
WITH p AS (SELECT DISTINCT ON (id) * FROM dedupe_pairs),
act AS (SELECT id FROM leads WHERE archived_at IS NULL)
SELECT decision, count(*) AS pairs FROM p
WHERE decision <> 'pending' OR (lead_a_id IN (SELECT id FROM act) AND lead_b_id IN (SELECT id FROM act))
GROUP BY decision
"""
