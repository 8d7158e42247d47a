"""Graph steps as iterative DataFrame joins: connected components and pointer chains.

Both run a few rounds of joins until nothing changes. Each round's state is
materialized with a reliable checkpoint (in the session's checkpoint folder)
so the plan does not grow with the number of rounds and a lost executor only
costs the current round. Per round, one count decides whether to go on.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostermill.operators.frames import by_shuffle, checkpoint

def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every node on an edge with the smallest node id of its component.

    Alternates two steps on the edge table until it no longer changes. The
    first links every larger neighbour of a node to the smallest node in its
    neighbourhood, the second links a node and its smaller neighbours to the
    smallest of them. Both keep components intact, and the table ends as one
    star per component. Whole branches move in each round, so rounds grow with
    the logarithm of the number of nodes and there is no cap on them. Hubs are
    safe: minima are combined before the shuffle and joined back one row per
    node, which Spark can split when a node has very many edges.

    Null ends and self-links are ignored; repeated edges and their direction
    do not matter. Returns (node, component).
    """
    ends = edges.select(F.greatest(src, dst).alias("a"), F.least(src, dst).alias("b"), F.col(src).alias("_s"),
                        F.col(dst).alias("_d"))
    stars = checkpoint(ends.filter("_s is not null and _d is not null and a != b").select("a", "b").distinct())
    seen = None
    while True:
        mark = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark[0] == 0 or mark == seen:
            break
        seen = mark
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("_m")).select("a", F.least("a", "_m").alias("_m"))
        large = both.join(low, "a").filter("b > a").select(F.col("b").alias("a"), F.col("_m").alias("b"))
        low = large.groupBy("a").agg(F.min("b").alias("_m"))
        pairs = F.explode(F.array(F.struct("a", F.col("_m").alias("b")), F.struct(F.col("b").alias("a"),
                                                                                    F.col("_m").alias("b"))))
        small = large.join(low, "a").select(pairs.alias("_e")).select("_e.a", "_e.b")
        stars = checkpoint(small.filter("a != b").distinct())
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def resolve_pointers(nodes: DataFrame, key: str = "id", pointer: str = "merged_into_id") -> DataFrame:
    """Follow pointer chains to their end by pointer doubling.

    For every node with a non-null pointer: ``final_id`` = the first node on
    its chain whose pointer is null, ``hops`` = pointers followed. A chain that
    reaches an unknown id or cycles gives null for both. A chain of length L
    resolves in about log2(L) rounds. Returns (id, final_id, hops).
    """
    n = nodes.select(F.col(key).alias("id"), F.col(pointer).alias("ptr")).dropDuplicates(["id"])
    n = checkpoint(n)
    # state: open (to points at a node with its own pointer), done, or broken.
    terminal = n.filter(F.col("ptr").isNull()).select(F.col("id").alias("to"), F.lit(True).alias("_term"))
    known = n.select(F.col("id").alias("to"), F.lit(True).alias("_known"))
    state = (
        n.filter(F.col("ptr").isNotNull())
        .select("id", F.col("ptr").alias("to"), F.lit(1).alias("hops"))
        .join(by_shuffle(terminal), "to", "left")
        .join(by_shuffle(known), "to", "left")
        .select(
            "id", "to", "hops",
            F.when(F.col("_term"), F.lit("done")).when(F.col("_known").isNull(), F.lit("broken"))
            .otherwise(F.lit("open")).alias("st"),
        )
    )
    state = checkpoint(state)
    total = state.count()
    rounds = max(1, math.ceil(math.log2(total + 1)) + 2)
    for _ in range(rounds):
        if state.filter(F.col("st") == "open").limit(1).count() == 0:
            break
        nxt = state.select(F.col("id").alias("to"), F.col("to").alias("_to2"), F.col("hops").alias("_h2"),
                           F.col("st").alias("_st2"))
        stepped = state.join(by_shuffle(nxt), "to", "left").select(
            "id",
            F.when(F.col("st") == "open", F.col("_to2")).otherwise(F.col("to")).alias("to"),
            F.when(F.col("st") == "open", F.col("hops") + F.col("_h2")).otherwise(F.col("hops")).alias("hops"),
            F.when(F.col("st") == "open", F.col("_st2")).otherwise(F.col("st")).alias("st"),
        )
        state = checkpoint(stepped)
    return state.select(
        "id",
        F.when(F.col("st") == "done", F.col("to")).alias("final_id"),
        F.when(F.col("st") == "done", F.col("hops")).cast("int").alias("hops"),
    )
