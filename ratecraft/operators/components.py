"""Connected components of the policy-vehicle graph (superpolicies).

Policies and vehicles are nodes; every master row is an edge between its
policy and its VIN. Each VIN first links its policies to the VIN's smallest
policy (a star, never all pairs), which gives a policy graph with the same
components. The alternating large-star / small-star algorithm (Kiveris et al.,
"Connected Components in MapReduce and Beyond", SoCC 2014) then contracts that
graph in O(log^2 n) rounds: every round is a pair of aggregations and joins on
the edge table, and the edge table is written to the shared checkpoint folder
each round so lineage never grows. The loop runs until the graph is a forest
of stars centred on each component's smallest policy and fails at a safety
limit instead of stopping early.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_ROUNDS = 200


def policy_edges(rows: DataFrame, policy: str = "policyid", vin: str = "vin") -> DataFrame:
    """Policy-to-policy edges (hi, lo), hi > lo, linking each VIN's policies to its smallest one."""
    pv = rows.select(F.col(policy).alias("p"), F.col(vin).alias("v")).where(
        F.col("p").isNotNull() & F.col("v").isNotNull()
    ).distinct()
    # Partial aggregation makes the per-VIN minimum safe for VINs on many policies.
    vmin = pv.groupBy("v").agg(F.min("p").alias("m"))
    e = pv.join(vmin, "v").where(F.col("p") != F.col("m"))
    return e.select(F.col("p").alias("hi"), F.col("m").alias("lo")).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    # m(u) = min of u and all its neighbours; every larger neighbour v of u links to m(u).
    sym = e.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        e.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    )
    mins = sym.groupBy("u").agg(F.min("v").alias("mv")).select("u", F.least("u", "mv").alias("m"))
    out = sym.where(F.col("v") > F.col("u")).join(mins, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo"))
    return out.where(F.col("hi") != F.col("lo")).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    # For node u, its smaller neighbours and u itself link to m(u) = min of them.
    mins = e.groupBy(F.col("hi").alias("u")).agg(F.min("lo").alias("m"))
    smaller = e.join(mins, e["hi"] == mins["u"]).select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    to_min = mins.select(F.col("u").alias("hi"), F.col("m").alias("lo"))
    return smaller.where(F.col("hi") != F.col("lo")).unionByName(to_min).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    """True when every node has at most one smaller neighbour and no centre is itself a leaf.

    One aggregation over the node roles answers both questions in a single job.
    """
    roles = e.select(F.col("hi").alias("node"), F.lit(1).alias("as_hi"), F.lit(0).alias("as_lo")).unionByName(
        e.select(F.col("lo").alias("node"), F.lit(0).alias("as_hi"), F.lit(1).alias("as_lo"))
    )
    per_node = roles.groupBy("node").agg(F.sum("as_hi").alias("h"), F.max("as_lo").alias("l"))
    bad = per_node.where((F.col("h") > 1) | ((F.col("h") >= 1) & (F.col("l") > 0))).limit(1).count()
    return bad == 0


def _save(df: DataFrame) -> DataFrame:
    """Reliable checkpoint to spark.checkpoint.dir (survives lost executors), computed once."""
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    saved = df.checkpoint(eager=True)
    df.unpersist()
    return saved


def star_forest(edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Contract edges (hi, lo), hi > lo, until every node but a component's smallest points at that smallest node.

    Nodes without an edge do not appear; the result holds one row (hi, lo) per other node.
    """
    e = _save(edges.distinct())
    rounds = 0
    while not _is_star_forest(e):
        rounds += 1
        if rounds > max_rounds:
            raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
        e = _save(_small_star(_large_star(e)))
    return e


def component_labels(rows: DataFrame, policy: str = "policyid", vin: str = "vin",
                     max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """(policy, label) for every policy: label = smallest policy id in its component."""
    policies = rows.select(F.col(policy).alias("p")).where(F.col("p").isNotNull()).distinct()
    e = star_forest(policy_edges(rows, policy, vin), max_rounds)
    labels = policies.join(e, policies["p"] == e["hi"], "left").select(
        F.col("p").alias(policy), F.coalesce(F.col("lo"), F.col("p")).alias("superpolicy_id")
    )
    return labels


def superpolicies(rows: DataFrame, key: str = "vin_date", policy: str = "policyid", vin: str = "vin") -> DataFrame:
    """One row per distinct record key with its superpolicy id (smallest linked policy)."""
    labels = component_labels(rows, policy, vin).persist(StorageLevel.MEMORY_AND_DISK)
    kp = rows.select(key, policy).where(F.col(policy).isNotNull()).distinct()
    # A key held by two policies shares their VIN, so both carry the same label.
    return kp.join(labels, policy).groupBy(key).agg(F.min("superpolicy_id").alias("superpolicy_id"))
