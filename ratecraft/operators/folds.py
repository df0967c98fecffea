"""Group-safe folds balanced on loss cost, and the seed search that picks them.

Records are reduced once to per-group sums of exposure and loss by coverage,
so every later step works on one row per group. A seed's shuffle is an order
of the groups by a seeded 64-bit hash; a group's 0-based position in that
order decides its fold (folds 1..k-1 take n div k groups each, fold k the
rest). Groups are neither sorted nor shuffled for that: the top bits of the hash
cut each seed's groups into buckets, whose sizes tell in which bucket a fold
begins; only the groups of those few buckets are ranked to find its first
group, and every group then compares itself with the first groups. The hash
depends only on (seed, group), so the same seed gives the same folds on any
cluster layout.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.functions.columns import ratio_or_zero
from ratecraft.sources.tables import ANALYSIS_COVERAGES, COVERAGES, materialize

# Above this many groups hashes are ordered as unsigned numbers.
UNSIGNED_FROM = 1_000_000
# Groups per (seed, bucket), as long as that takes no more than 2 ** MOST_BUCKET_BITS buckets a seed.
GROUPS_PER_BUCKET, MOST_BUCKET_BITS = 64, 11
# Seeds evaluated per pass; a task keeps one count per seed and bucket.
SEEDS_PER_PASS = 300


def coverage_sums(df: DataFrame, coverages=ANALYSIS_COVERAGES) -> list[Column]:
    aggs = []
    for c in coverages:
        ee, inc = COVERAGES[c]
        aggs += [F.coalesce(F.sum(ee), F.lit(0.0)).alias(f"ee_{c}"), F.coalesce(F.sum(inc), F.lit(0.0)).alias(f"inc_{c}")]
    return aggs


def coverage_stats(records: DataFrame, coverages=ANALYSIS_COVERAGES) -> DataFrame:
    """Per coverage: exposure, loss, ratio-of-sums pure premium and exposure weight."""
    wide = records.agg(*coverage_sums(records, coverages))
    total_ee = reduce(lambda a, b: a + b, [F.col(f"ee_{c}") for c in coverages])
    rows = [
        F.struct(
            F.lit(c).alias("coverage"),
            F.col(f"ee_{c}").alias("ee"),
            F.col(f"inc_{c}").alias("incurred"),
            ratio_or_zero(f"inc_{c}", f"ee_{c}").alias("pp"),
            F.when(total_ee > F.lit(0), F.col(f"ee_{c}") / total_ee).otherwise(F.lit(0.0)).alias("weight"),
        )
        for c in coverages
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def group_sums(records: DataFrame, group: str, coverages=ANALYSIS_COVERAGES, extra: list[str] | None = None) -> DataFrame:
    """One row per group (and extra keys) with exposure and loss sums per coverage."""
    keys = [group] + (extra or [])
    return records.groupBy(*keys).agg(*coverage_sums(records, coverages), F.count(F.lit(1)).alias("records"))


def _shuffled(groups: DataFrame, group: str, seeds: list[int], n_groups: int) -> DataFrame:
    """Each group row once per seed, with ``_h``: its place in that seed's shuffle (ties by group)."""
    # Every group is replicated once per seed of this pass: that is the work itself.
    x = groups.select("*", F.explode(F.array(*[F.lit(int(s)) for s in seeds])).alias("seed"))
    h = F.xxhash64(F.col("seed").cast("string"), F.lit(":"), F.col(group).cast("string"))
    return x.withColumn("_h", h.bitwiseXOR(F.lit(-(2**63))) if n_groups > UNSIGNED_FROM else h)


def _first_groups(groups: DataFrame, group: str, seeds: list[int], n_groups: int, positions: list[int]) -> DataFrame:
    """One row per seed with (_h<i>, _g<i>), the hash and the group at the i-th of the 0-based ``positions``."""
    bits = min(MOST_BUCKET_BITS, max(1, math.ceil(math.log2(max(1, n_groups / GROUPS_PER_BUCKET)))))
    x = _shuffled(groups.select(group), group, seeds, n_groups).withColumn("_b", F.shiftright("_h", 64 - bits))
    sizes = x.groupBy("seed", "_b").agg(F.count(F.lit(1)).alias("_n"))
    up_to = F.sum("_n").over(Window.partitionBy("seed").orderBy("_b"))
    sizes = sizes.withColumn("_before", up_to - F.col("_n"))
    wanted = F.posexplode(F.array(*[F.lit(p).cast("long") for p in positions])).alias("_i", "_pos")
    wanted = sizes.select("seed", "_b", "_n", "_before", wanted).where("_pos >= _before AND _pos < _before + _n")
    wanted = materialize(wanted.select("seed", "_b", "_i", (F.col("_pos") - F.col("_before") + 1).alias("_r")), groups.sparkSession, "fold_starts")
    near = x.join(F.broadcast(wanted.select("seed", "_b").distinct()), ["seed", "_b"])
    near = near.withColumn("_r", F.row_number().over(Window.partitionBy("seed", "_b").orderBy("_h", group)))
    found = near.join(F.broadcast(wanted), ["seed", "_b", "_r"])
    return found.groupBy("seed").agg(*[F.max(F.when(F.col("_i") == i, F.col(c))).alias(f"{name}{i}")
                                       for i in range(len(positions)) for c, name in (("_h", "_h"), (group, "_g"))])


def seeded_parts(groups: DataFrame, group: str, seeds: list[int], n_groups: int, positions: list[int]) -> DataFrame:
    """Each group row once per seed, with ``part``: how many of the ``positions`` lie at or before its own.

    A group's position is its 0-based place in the seed's shuffle. ``groups`` is read three times.
    """
    if not positions:
        return _shuffled(groups, group, seeds, n_groups).drop("_h").withColumn("part", F.lit(0))
    starts = materialize(_first_groups(groups, group, seeds, n_groups, positions), groups.sparkSession, "fold_starts")
    x = _shuffled(groups, group, seeds, n_groups).join(F.broadcast(starts), "seed")

    def reached(i: int) -> Column:
        h, g = F.col(f"_h{i}"), F.col(f"_g{i}")
        tie = F.coalesce(F.col(group) >= g, g.isNull())  # NULL comes first
        return F.when((F.col("_h") > h) | ((F.col("_h") == h) & tie), F.lit(1)).otherwise(F.lit(0))

    part = reduce(lambda a, b: a + b, [reached(i) for i in range(len(positions))])
    return x.select(*groups.columns, "seed", part.alias("part"))


def seeded_folds(groups: DataFrame, group: str, seeds: list[int], n_groups: int, k: int) -> DataFrame:
    """Each group row once per seed, with its ``fold``.

    Folds 1..k-1 take n div k consecutive positions, fold k the rest (all of them if n < k).
    """
    size = n_groups // k
    parts = seeded_parts(groups, group, seeds, n_groups, [i * size for i in range(1, k)] if size else [])
    return parts.withColumn("fold", F.col("part") + 1 if size else F.lit(k)).drop("part")


def assign_folds(groups: DataFrame, group: str, seed: int, k: int = 10, n_groups: int | None = None) -> DataFrame:
    """(group, fold) for one seed."""
    n = groups.count() if n_groups is None else n_groups
    return seeded_folds(groups.select(group), group, [seed], n, k).select(group, "fold")


def overall_stats(records: DataFrame, coverages=ANALYSIS_COVERAGES) -> dict[str, tuple[float, float]]:
    """{coverage: (overall PP, exposure weight)}: five pairs of numbers, fetched once."""
    rows = coverage_stats(records, coverages).collect()
    return {r["coverage"]: (float(r["pp"]), float(r["weight"])) for r in rows}


def fold_objectives(group_totals: DataFrame, assigned: DataFrame, group: str, overall: dict, k: int,
                    by: list[str] | None = None, coverages=ANALYSIS_COVERAGES,
                    scored: DataFrame | None = None) -> DataFrame:
    """Per (by..., fold) objective: sum over coverages of weight x |fold PP - overall PP|.

    Empty folds count with PP 0. ``overall`` comes from :func:`overall_stats`.
    ``scored`` lists the (by...) rows when the caller knows them, which saves a pass.
    """
    by = by or []
    # The assignment may already carry the group sums (seed search); otherwise join them.
    j = assigned if "ee_" + coverages[0] in assigned.columns else assigned.join(group_totals, group)
    sums = j.groupBy(*by, "fold").agg(*[
        F.sum(F.col(f"{m}_{c}")).alias(f"{m}_{c}") for c in coverages for m in ("ee", "inc")
    ])
    folds = F.explode(F.sequence(F.lit(1), F.lit(k))).alias("fold")
    if scored is None:
        scored = assigned.select(*by).distinct() if by else assigned.sparkSession.range(1)
    spine = scored.select(*by, folds)
    full = spine.join(sums, by + ["fold"], "left")
    terms = [
        F.lit(overall[c][1]) * F.abs(ratio_or_zero(F.coalesce(F.col(f"inc_{c}"), F.lit(0.0)),
                                                   F.coalesce(F.col(f"ee_{c}"), F.lit(0.0))) - F.lit(overall[c][0]))
        for c in coverages
    ]
    obj = reduce(lambda a, b: a + b, terms)
    return full.select(*by, "fold", obj.alias("objective"))


def seed_search(group_totals: DataFrame, group: str, overall: dict, seeds: list[int], k: int = 10,
                n_groups: int | None = None, batch: int | None = None) -> DataFrame:
    """(seed, avg_objective, fold_1_obj..fold_k_obj) for every seed, in batches of seeds.

    Each batch's scores are written before the next batch starts. Tasks add up their own groups by seed and fold, so
    what is shuffled grows with the seeds and not with the groups.
    """
    spark = group_totals.sparkSession
    n = group_totals.count() if n_groups is None else n_groups
    batch = batch or SEEDS_PER_PASS
    parts = []
    for i in range(0, len(seeds), batch):
        chunk = seeds[i:i + batch]
        assigned = seeded_folds(group_totals, group, chunk, n, k)
        scored = spark.createDataFrame([(s,) for s in chunk], "seed int")
        part = fold_objectives(group_totals, assigned, group, overall, k, by=["seed"], scored=scored)
        parts.append(materialize(part, spark, "seed_scores"))
    per_fold = reduce(lambda a, b: a.unionByName(b), parts)
    wide = per_fold.groupBy("seed").pivot("fold", list(range(1, k + 1))).agg(F.first("objective"))
    fold_cols = [F.coalesce(F.col(str(i)), F.lit(0.0)) for i in range(1, k + 1)]
    avg = reduce(lambda a, b: a + b, fold_cols) / F.lit(float(k))
    return wide.select(
        F.col("seed").cast("int").alias("seed"), avg.alias("avg_objective"),
        *[c.alias(f"fold_{i}_obj") for i, c in enumerate(fold_cols, start=1)],
    )


def best_seed(scores: DataFrame) -> int:
    """Lowest average objective, earliest seed on ties (a one-row top-k)."""
    return int(scores.orderBy(F.col("avg_objective").asc(), F.col("seed").asc()).select("seed").first()[0])
