"""Superpolicies: policies linked through shared vehicles, and their reports."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.operators.components import component_labels, policy_edges, star_forest, superpolicies
from ratecraft.sources.tables import materialize, new_output_dir, read_table


def edge_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All master rows, projected to the record key and the two node columns."""
    return read_table(spark, data_dir, "policy_vehicles").select("vin_date", "policyid", "vin", "loaded_at")


def summarize(links: DataFrame, rows: DataFrame) -> DataFrame:
    """Records, policies, superpolicies, VINs, percent reduction and the largest superpolicy."""
    d = rows.select("vin_date", "policyid", "vin").distinct().join(links, "vin_date")
    per_sp = d.select("superpolicy_id", "vin_date").distinct().groupBy("superpolicy_id").agg(
        F.count(F.lit(1)).alias("n"))
    counts = d.agg(
        F.count_distinct("vin_date").alias("records"),
        F.count_distinct("policyid").alias("policies"),
        F.count_distinct("superpolicy_id").alias("superpolicies"),
        F.count_distinct("vin").alias("vins"),
    ).first()
    largest = per_sp.agg(F.max("n")).first()[0]
    reduction = 100.0 * (1.0 - counts["superpolicies"] / counts["policies"]) if counts["policies"] else None
    schema = "records bigint, policies bigint, superpolicies bigint, vins bigint, reduction_pct double, largest_records bigint"
    return rows.sparkSession.createDataFrame(
        [(counts["records"], counts["policies"], counts["superpolicies"], counts["vins"], reduction, largest)], schema
    )


@dataclass
class SuperpolicyRun:
    path: str
    summary: dict = field(default_factory=dict)


def run_superpolicy_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, report: bool = False) -> SuperpolicyRun:
    """Link policies over all master rows; write (vin_date, superpolicy_id); with ``report``, summarise the result."""
    out_dir = out_dir or new_output_dir(spark, "superpolicy")
    rows = edge_rows(spark, data_dir)
    path = f"{out_dir}/superpolicies"
    superpolicies(rows).write.mode("overwrite").parquet(path)
    links = spark.read.parquet(path)
    return SuperpolicyRun(path, summarize(links, rows).first().asDict() if report else {})


def superpolicy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = run_superpolicy_job(spark, data_dir, report=True)
    return spark.read.parquet(run.path).select("vin_date", "superpolicy_id")


def superpolicy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    run = run_superpolicy_job(spark, data_dir)
    return summarize(spark.read.parquet(run.path), edge_rows(spark, data_dir))


def superpolicy_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, policies and vehicles of every superpolicy."""
    links = superpolicy_job(spark, data_dir)
    d = edge_rows(spark, data_dir).select("vin_date", "policyid", "vin").join(links, "vin_date")
    # Distinct pairs first, then counts: partial aggregation keeps the fleet's superpolicy spread out.
    parts = [
        d.select("superpolicy_id", c).distinct().groupBy("superpolicy_id").agg(F.count(F.lit(1)).alias(name))
        for c, name in (("vin_date", "records"), ("policyid", "policies"), ("vin", "vins"))
    ]
    return parts[0].join(parts[1], "superpolicy_id").join(parts[2], "superpolicy_id")


def initial_crossing_vins(spark: SparkSession, data_dir: str) -> DataFrame:
    """VINs held by two or more policies: the links a linking round has to resolve."""
    pv = edge_rows(spark, data_dir).select("vin", "policyid").where(F.col("policyid").isNotNull()).distinct()
    return (
        pv.groupBy("vin")
        .agg(F.count(F.lit(1)).alias("n_policies"), F.min("policyid").alias("min_policy"), F.max("policyid").alias("max_policy"))
        .where(F.col("n_policies") >= 2)
    )


def fingerprint(links: DataFrame, rows: DataFrame, side: str) -> DataFrame:
    used = rows.select("policyid", "vin").distinct()
    c = links.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("superpolicy_id").alias("components"),
        F.min("superpolicy_id").alias("min_label"),
        F.max("superpolicy_id").alias("max_label"),
    ).first()
    u = used.agg(F.count_distinct("policyid").alias("p"), F.count_distinct("vin").alias("v")).first()
    stats = {"rows": c["rows"], "columns": len(links.columns), "components": c["components"], "policies": u["p"],
             "vins": u["v"], "min_label": c["min_label"], "max_label": c["max_label"]}
    return {k: (None if v is None else float(v)) for k, v in stats.items()}


def fingerprint_diff(old_rows: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Link each row set, then compare their summary fingerprints without aligning rows."""
    spark = new_rows.sparkSession
    sides = {}
    for side, r in (("old", old_rows), ("new", new_rows)):
        links = superpolicies(r).select("vin_date", "superpolicy_id")
        sides[side] = fingerprint(links, r, side)
    out = []
    for side in ("old", "new"):
        out += [(side, k, v) for k, v in sides[side].items()]
    out += [("equal", k, 1.0 if sides["old"][k] == sides["new"][k] else 0.0) for k in sides["old"]]
    return spark.createDataFrame(out, "side string, statistic string, value double")


def refreshed_labels(known: DataFrame, seen: DataFrame, arrived: DataFrame) -> DataFrame:
    """(policyid, old_superpolicy_id, superpolicy_id) of every policy after new rows have arrived.

    ``known`` holds (policyid, superpolicy_id) over the rows ``seen`` so far. Superpolicies never break up, so each one
    is a single node from here on, and only vehicles with new rows can link anything: the iterated part works on a
    graph the size of the arrivals. A policy that is new has no old superpolicy.
    """
    new = arrived.select("vin", "policyid").distinct()
    held = seen.select("vin", "policyid").join(new.select("vin").distinct(), "vin", "left_semi")
    known = known.select("policyid", F.col("superpolicy_id").alias("old_superpolicy_id"))
    nodes = held.unionByName(new).distinct().join(known, "policyid", "left").select(
        "vin", F.coalesce("old_superpolicy_id", "policyid").alias("policyid"))
    forest = star_forest(policy_edges(nodes))
    fresh = new.select("policyid").distinct().join(known, "policyid", "left_anti").withColumn(
        "old_superpolicy_id", F.lit(None).cast("long"))
    labels = known.unionByName(fresh).withColumn("node", F.coalesce("old_superpolicy_id", "policyid"))
    return labels.join(forest, F.col("node") == F.col("hi"), "left").select(
        "policyid", "old_superpolicy_id", F.coalesce("lo", "node").alias("superpolicy_id"))


@dataclass
class RefreshRun:
    links_path: str  # (vin_date, superpolicy_id) over all rows
    report_path: str  # one row per old superpolicy
    conflicts: dict  # superpolicies that now mix splits, and their records


def run_refresh_job(known: DataFrame, seen: DataFrame, arrived: DataFrame, splits: DataFrame, out_dir: str | None = None) -> RefreshRun:
    """Update superpolicies with arrived rows and report which old ones merged, and where that mixes splits.

    ``splits`` holds (superpolicy_id, split) of the old superpolicies.
    """
    spark = seen.sparkSession
    out_dir = out_dir or new_output_dir(spark, "superpolicy_refresh")
    labels = materialize(refreshed_labels(known, seen, arrived), spark, "refreshed_labels")
    keys = seen.select("vin_date", "policyid").unionByName(arrived.select("vin_date", "policyid")).distinct()
    links_path, report_path = f"{out_dir}/superpolicies", f"{out_dir}/merged"
    keys.join(labels, "policyid").groupBy("vin_date").agg(F.min("superpolicy_id").alias("superpolicy_id")).write.parquet(links_path)

    records = seen.select("vin_date", "policyid").distinct().join(labels, "policyid").select(
        "old_superpolicy_id", "vin_date").distinct().groupBy("old_superpolicy_id").agg(F.count(F.lit(1)).alias("records"))
    old = labels.where("old_superpolicy_id IS NOT NULL").select("old_superpolicy_id", "superpolicy_id").distinct()
    old = old.join(splits.withColumnRenamed("superpolicy_id", "old_superpolicy_id"), "old_superpolicy_id", "left")
    merged = old.groupBy("superpolicy_id").agg(
        F.count(F.lit(1)).alias("n_merged"), (F.min("split") != F.max("split")).alias("mixed"))
    old.join(records, "old_superpolicy_id").join(merged, "superpolicy_id").select(
        "old_superpolicy_id", "superpolicy_id", "records", "n_merged", "split",
        F.coalesce("mixed", F.lit(False)).alias("split_conflict")).write.parquet(report_path)

    mixed = spark.read.parquet(report_path).where("split_conflict").select("superpolicy_id").distinct()
    n = spark.read.parquet(links_path).join(mixed, "superpolicy_id").agg(
        F.count_distinct("superpolicy_id").alias("superpolicies"), F.count(F.lit(1)).alias("records"))
    n.write.parquet(f"{out_dir}/conflicts")
    return RefreshRun(links_path, report_path, spark.read.parquet(f"{out_dir}/conflicts").first().asDict())


def policies_of(rows: DataFrame) -> DataFrame:
    """(policyid, superpolicy_id) of the given rows, as a written table."""
    return materialize(component_labels(rows), rows.sparkSession, "policy_labels")
