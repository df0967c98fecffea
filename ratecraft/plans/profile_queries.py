"""Profiles of the master table and of the modelling target."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.functions.columns import ratio_or_null
from ratecraft.operators import profile as pr
from ratecraft.sources.tables import COVERAGES, current_master, new_output_dir, read_table

TARGET_CAP = 100_000.0


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.quality_report(read_table(spark, data_dir, "policy_vehicles")).select(
        "column", "dtype", "total_rows", "nan_count", "nan_pct", "zero_count", "zero_pct", "unique_values")


def approx_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.quality_report(read_table(spark, data_dir, "policy_vehicles"), approx=True).select(
        "column", "dtype", "total_rows", "nan_count", "zero_count", "unique_values")


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.describe(read_table(spark, data_dir, "policy_vehicles"))


def classify_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.classify_columns(read_table(spark, data_dir, "policy_vehicles")).select(
        "column", "non_null", "n_distinct", "categorical")


def _classes(df: DataFrame, tallies: DataFrame | None = None) -> tuple[list[str], list[str]]:
    """(categorical columns, continuous numeric columns); the class table has one row per column."""
    from ratecraft.sources.tables import is_numeric

    rows = pr.classify_columns(df, tallies=tallies).collect()
    cat = [r["column"] for r in rows if r["categorical"]]
    types = {f.name: f.dataType for f in df.schema.fields}
    cont = [r["column"] for r in rows if not r["categorical"] and is_numeric(types[r["column"]])]
    return cat, cont


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, "policy_vehicles")
    tallies = pr.value_tallies(df)
    cat, _ = _classes(df, tallies)
    return pr.value_counts(df, cat, tallies=tallies)


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, "policy_vehicles")
    _, cont = _classes(df)
    return pr.histogram(df, cont)


def profile_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column in one table: top values for categorical ones, histogram bins for continuous ones."""
    df = read_table(spark, data_dir, "policy_vehicles")
    tallies = pr.value_tallies(df)
    cat, cont = _classes(df, tallies)
    top = pr.value_counts(df, cat, tallies=tallies).select(
        "column", F.lit("top_value").alias("kind"), F.col("rank").alias("position"), F.col("value").alias("label"),
        F.lit(None).cast("double").alias("lower"), "count")
    hist = pr.histogram(df, cont).where(F.col("variant") == "plain").select(
        "column", F.lit("histogram").alias("kind"), F.col("bin").alias("position"), F.lit(None).cast("string").alias("label"),
        "lower", "count")
    return top.unionByName(hist)


def zero_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    m = current_master(spark, data_dir)
    pieces = []
    for cov, (ee, inc) in COVERAGES.items():
        for measure, c in (("ee", ee), ("incurred", inc)):
            pieces.append(F.struct(F.lit(cov).alias("coverage"), F.lit(measure).alias("measure"), F.col(c).alias("x")))
    lv = m.select("vehicle_type", F.explode(F.array(*pieces)).alias("p")).select("vehicle_type", "p.*")
    rows = F.count(F.lit(1))
    zeros = F.count_if(F.col("x") == F.lit(0.0))
    return lv.groupBy("vehicle_type", "coverage", "measure").agg(
        rows.alias("rows"), zeros.alias("zeros"), (F.lit(100.0) * zeros / rows).alias("zero_pct"),
        F.avg(F.when(F.col("x") > F.lit(0.0), F.col("x"))).alias("mean_positive"))


def coverage_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    m = current_master(spark, data_dir)
    a, b = "ee_bi_imps", "ee_pd_imps"
    s = m.agg(
        F.try_divide(F.covar_samp(a, b), F.stddev_samp(a) * F.stddev_samp(b)).alias("r0"),
        F.stddev_samp(a).alias("sa"), F.stddev_samp(b).alias("sb"),
        F.avg(F.col(a) - F.col(b)).alias("mean_diff"),
        (F.lit(100.0) * F.count_if(F.col(a) == F.col(b)) / F.count(F.lit(1))).alias("pct_equal"),
        F.try_divide(F.sum(COVERAGES["bi"][1]) + F.sum(COVERAGES["pd"][1]), F.sum(a)).alias("combined_pp"),
    )
    r = F.when((F.col("sa") == 0) | (F.col("sb") == 0), F.lit(None).cast("double")).otherwise(F.col("r0"))
    s = s.withColumn("r", r)
    verdict = (F.when(F.col("pct_equal") > F.lit(90.0), F.lit("same"))
               .when(F.col("r") > F.lit(0.95), F.lit("combine")).otherwise(F.lit("separate")))
    return s.select("r", "mean_diff", "pct_equal", "combined_pp", verdict.alias("verdict"))


def capped_target(cap: float = TARGET_CAP) -> Column:
    """Bodily-injury pure premium of a master row, at most ``cap``; NULL without exposure."""
    ee, inc = COVERAGES["bi"]
    pp = ratio_or_null(inc, ee)
    return F.when(pp > F.lit(cap), F.lit(cap)).otherwise(pp)


def target_rows(master: DataFrame, cap: float = TARGET_CAP) -> DataFrame:
    """Bodily-injury pure premium target: NULL dropped, capped at ``cap``."""
    ee, inc = COVERAGES["bi"]
    pp = ratio_or_null(inc, ee)
    t = master.select("vin_date", pp.alias("pp_bi"), F.col(ee).alias("weight")).where(F.col("pp_bi").isNotNull())
    return t.select(
        "vin_date", "pp_bi",
        F.when(F.col("pp_bi") > F.lit(cap), F.lit(cap)).otherwise(F.col("pp_bi")).alias("target"),
        (F.col("pp_bi") > F.lit(cap)).alias("capped"), "weight")


def prepare_target(spark: SparkSession, data_dir: str) -> DataFrame:
    return target_rows(current_master(spark, data_dir))


def target_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = target_rows(current_master(spark, data_dir))
    probs = [0.5, 0.75, 0.9, 0.95, 0.99]
    s = t.agg(
        F.count(F.lit(1)).alias("rows"),
        (F.lit(100.0) * F.count_if(F.col("target") == F.lit(0.0)) / F.count(F.lit(1))).alias("zero_pct"),
        F.avg("target").alias("mean"), F.stddev_samp("target").alias("std"),
        F.count_if("capped").alias("at_cap"),
    )
    q = pr.exact_quantiles(t.select(F.lit("target").alias("g"), "target"), "g", "target", probs)
    wide = q.groupBy("g").pivot("p", probs).agg(F.first("q"))
    names = ["p50", "p75", "p90", "p95", "p99"]
    qrow = wide.select(*[F.col(f"`{p}`").alias(n) for p, n in zip(probs, names)]).first()
    srow = s.first()
    vals = [srow["rows"], srow["zero_pct"], srow["mean"], srow["std"]] + [qrow[n] if qrow else None for n in names] + [srow["at_cap"]]
    schema = ("rows bigint, zero_pct double, mean double, std double, p50 double, p75 double, p90 double, "
              "p95 double, p99 double, at_cap bigint")
    return spark.createDataFrame([tuple(vals)], schema)


def approx_target_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per vehicle type: rows and approximate p50/p90/p99 of positive bodily-injury pure premium."""
    ee, inc = COVERAGES["bi"]
    m = current_master(spark, data_dir).where((F.col(ee) > 0) & (F.col(inc) > 0))
    pp = F.col(inc) / F.col(ee)
    q = F.percentile_approx(pp, [0.5, 0.9, 0.99], accuracy)
    return m.groupBy("vehicle_type").agg(F.count(F.lit(1)).alias("rows"), q.alias("q")).select(
        "vehicle_type", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def pick_column(spark: SparkSession, data_dir: str, candidates: tuple[str, ...] = ("st_raw", "insstate")) -> DataFrame:
    """Of rival columns prefer fewer missing values, then more distinct values, then the first."""
    m = read_table(spark, data_dir, "policy_vehicles")
    stats = []
    for c in candidates:
        missing = F.col(c).isNull() | (F.col(c) == F.lit(""))
        r = m.agg(F.count_if(missing).alias("nulls"),
                  F.count_distinct(F.when(~missing, F.col(c))).alias("n_distinct")).first()
        stats.append((c, r["nulls"], r["n_distinct"]))
    best = min(range(len(stats)), key=lambda i: (stats[i][1], -stats[i][2], i))
    rows = [(c, n, d, i == best) for i, (c, n, d) in enumerate(stats)]
    return spark.createDataFrame(rows, "column string, nulls bigint, n_distinct bigint, chosen boolean")


def drop_zero_exposure(spark: SparkSession, data_dir: str, coverages=("bi", "pd", "pip", "coll", "comp"),
                       report_dir: str | None = None) -> DataFrame:
    """Current records without a zero exposure on any listed coverage; the dropped count and percent go to ``report_dir``."""
    from ratecraft.operators.clean import drop_zero_exposure as drop

    kept, report = drop(current_master(spark, data_dir), [COVERAGES[c][0] for c in coverages])
    spark.createDataFrame([report]).write.parquet(report_dir or new_output_dir(spark, "zero_exposure_report"))
    return kept.select("vin_date", "ee_bi_imps", "ee_coll_imp_imps")


def sample_rows(rows: DataFrame, key: str, seed: int, n: int | None = None, fraction: float = 0.10) -> DataFrame:
    """Seeded sample of exactly ``n`` rows (or round(fraction x rows)); every row has the same chance.

    Rows are ranked by a seeded hash of their key with the distributed running
    count, so the sample size is exact without sorting the table in one task.
    """
    from ratecraft.operators.ordering import running_sum

    h = F.xxhash64(F.lit(str(seed)), F.lit(":"), F.col(key).cast("string"))
    ranked = running_sum(rows.withColumn("_h", h), ["_h", key], None, "_pos", total_out="_n")
    want = F.least(F.lit(n), F.col("_n")) if n is not None else F.round(F.lit(fraction) * F.col("_n"))
    return ranked.where(F.col("_pos") <= want).drop("_h", "_pos", "_n")


def sample_records(spark: SparkSession, data_dir: str, seed: int = 42, n: int | None = None,
                   fraction: float = 0.10) -> DataFrame:
    return sample_rows(current_master(spark, data_dir), "vin_date", seed, n, fraction).select(
        "vin_date", "policyid", "ee_bi_imps")
