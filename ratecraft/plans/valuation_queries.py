"""Queries over the valuation: its inputs, its output and the checks on it.

Every function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratecraft.operators import glm
from ratecraft.operators.impute import (
    SEGMENT,
    density_percentile,
    drop_year_sentinel,
    impute_density,
    impute_odometer,
    impute_state,
    segment_lookup,
    zip_table,
)
from ratecraft.plans.offset import (
    OFFSET_COLUMNS,
    Lookups,
    offsets,
    master_for_valuation,
    read_quarantine,
    run_offset_job,
    valuation_base,
    valuation,
)
from ratecraft.operators.topk import smallest_per_group
from ratecraft.sources.tables import new_output_dir, read_table

ODO = "cef_est_curr_mi_grp_imps"


def offset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the offset job (writes offsets and quarantine) and read the offset table back."""
    run = run_offset_job(spark, data_dir)
    return spark.read.parquet(run.offset_path).select(*OFFSET_COLUMNS)


def segment_lookup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    lk = Lookups.read(spark, data_dir)
    return segment_lookup(master_for_valuation(spark, data_dir), lk.vin_segments).select(
        "vin_date", "vin", SEGMENT, "model_key"
    )


def impute_odometer_query(spark: SparkSession, data_dir: str) -> DataFrame:
    lk = Lookups.read(spark, data_dir)
    m = drop_year_sentinel(master_for_valuation(spark, data_dir))
    return impute_odometer(m, lk.odometer_defaults).select("vin_date", "CALC_VEH_AGE", ODO, "ODOMETER_IMP_FLAG")


def _state_filled(spark: SparkSession, data_dir: str, lk: Lookups) -> DataFrame:
    rows = segment_lookup(master_for_valuation(spark, data_dir), lk.vin_segments)
    return impute_state(rows, lk.state_defaults)


def impute_state_query(spark: SparkSession, data_dir: str) -> DataFrame:
    lk = Lookups.read(spark, data_dir)
    return _state_filled(spark, data_dir, lk).select("vin_date", SEGMENT, "st_raw", "STATE_IMP_FLAG")


def _percentiles(spark: SparkSession, data_dir: str, lk: Lookups) -> DataFrame:
    base = valuation_base(master_for_valuation(spark, data_dir), lk)
    return density_percentile(zip_table(lk.zip_density), base)


def density_percentile_query(spark: SparkSession, data_dir: str) -> DataFrame:
    lk = Lookups.read(spark, data_dir)
    return _percentiles(spark, data_dir, lk)


def impute_density_query(spark: SparkSession, data_dir: str) -> DataFrame:
    lk = Lookups.read(spark, data_dir)
    rows = _state_filled(spark, data_dir, lk)
    out = impute_density(rows, _percentiles(spark, data_dir, lk))
    return out.select("vin_date", SEGMENT, "zip", "geo_pop_density_ntile", "POP_DENSITY_IMP_FLAG")


def glm_score_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    from ratecraft.functions.columns import segment_key

    return offsets(spark, data_dir).select(
        "vin_date", SEGMENT, segment_key(SEGMENT).alias("model_key"), "Dep_factor", "veh_value_dep")


def dep_factor_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows above the review threshold, read back from the job's per-segment folders."""
    run = run_offset_job(spark, data_dir)
    q = read_quarantine(spark, run.quarantine_path)
    return q.select("vin_date", SEGMENT, "model_key", "CALC_VEH_AGE", ODO, "Dep_factor")


def quarantine_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore quarantined rows from their stored inputs and compare with the stored factor."""
    run = run_offset_job(spark, data_dir)
    q = read_quarantine(spark, run.quarantine_path)
    makes = master_for_valuation(spark, data_dir).select(F.col("vin_date").alias("_vd"), "dml_make_raw")
    q = q.join(makes, q["vin_date"] == makes["_vd"], "left").drop("_vd")
    lk = Lookups.read(spark, data_dir)
    table = glm.scoring_table(lk.glm_models, lk.glm_terms)
    rescored = glm.score(q, table, ODO, "geo_pop_density_ntile", "CALC_VEH_AGE", "st_raw", "dml_make_raw",
                         out="recomputed")
    return rescored.select(
        "vin_date", SEGMENT, F.col("Dep_factor").alias("stored"), "recomputed",
        (F.col("Dep_factor") - F.col("recomputed")).alias("diff"),
    )


def anomaly_exclusion(spark: SparkSession, data_dir: str, segment: str = "Basic Economy (Car)",
                      min_age: float = 18.0, min_factor: float = 1.0) -> DataFrame:
    """Older rule: flag one segment's young-looking anomalies; write the audit table of excluded rows."""
    run = run_offset_job(spark, data_dir)
    rows = spark.read.parquet(run.offset_path)
    hit = (F.col(SEGMENT) == F.lit(segment)) & (F.col("CALC_VEH_AGE") >= F.lit(min_age)) & (
        F.col("Dep_factor") > F.lit(min_factor))
    flagged = rows.withColumn("excluded", F.coalesce(hit, F.lit(False)))
    audit_path = new_output_dir(spark, "anomaly_audit")
    flagged.where("excluded").write.mode("overwrite").parquet(audit_path)
    return flagged.select("vin_date", SEGMENT, "CALC_VEH_AGE", "Dep_factor", "excluded")


def suspicious_records(spark: SparkSession, data_dir: str, age_min: float = 18.0, age_max: float = 24.0,
                       threshold: float = 1.2) -> DataFrame:
    v = offsets(spark, data_dir).select("vin_date", SEGMENT, "CALC_VEH_AGE", ODO, "Dep_factor")
    factor = v.where(F.col("CALC_VEH_AGE").between(age_min, age_max) & (F.col("Dep_factor") > F.lit(threshold)))
    odo = v.where((F.col("CALC_VEH_AGE") >= F.lit(20.0)) & (F.col(ODO) > F.lit(0.0)) & (F.col(ODO) < F.lit(25000.0)))
    cols = ["vin_date", SEGMENT, "rule", "CALC_VEH_AGE", ODO, "Dep_factor"]
    return factor.withColumn("rule", F.lit("factor")).select(*cols).unionByName(
        odo.withColumn("rule", F.lit("odometer")).select(*cols)
    )


def top_records(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k highest factors; a top-k report, so the limit is the feature."""
    v = offsets(spark, data_dir).where(F.col("Dep_factor").isNotNull())
    order = [F.col("Dep_factor").desc(), F.col("vin_date").asc(), F.col(SEGMENT).asc_nulls_first()]
    top = v.orderBy(*order).limit(k).select("vin_date", SEGMENT, "Dep_factor")
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order))).select(
        "rank", "vin_date", SEGMENT, "Dep_factor"
    )


def heatmap_age_odometer(spark: SparkSession, data_dir: str) -> DataFrame:
    v = offsets(spark, data_dir).where(
        F.col("Dep_factor").isNotNull()
        & F.col("CALC_VEH_AGE").between(0.0, 30.0)
        & F.col(ODO).between(0.0, 250000.0)
    )
    age_bin = F.least(F.floor(F.col("CALC_VEH_AGE") / F.lit(2.0)), F.lit(14)).cast("int")
    odo_bin = F.least(F.floor(F.col(ODO) / F.lit(10000.0)), F.lit(24)).cast("int")
    return v.groupBy(age_bin.alias("age_bin"), odo_bin.alias("odo_bin")).agg(
        F.count(F.lit(1)).alias("rows"), F.max("Dep_factor").alias("max_dep_factor")
    )


def cohort_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    v = offsets(spark, data_dir).where(F.col("Dep_factor").isNotNull())
    cohort = F.when(F.col("Dep_factor") > F.lit(1.0), F.lit("above")).otherwise(F.lit("at_or_below"))
    rows = F.count(F.lit(1))
    return v.groupBy(cohort.alias("cohort")).agg(
        rows.alias("rows"),
        F.avg("CALC_VEH_AGE").alias("mean_age"),
        F.avg(ODO).alias("mean_odometer"),
        F.avg("Dep_factor").alias("mean_dep_factor"),
        (F.lit(100.0) * F.count_if("ODOMETER_IMP_FLAG") / rows).alias("pct_odometer_imputed"),
        (F.lit(100.0) * F.count_if("POP_DENSITY_IMP_FLAG") / rows).alias("pct_density_imputed"),
    )


def before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Odometer mean and nulls before and after the fill."""
    lk = Lookups.read(spark, data_dir)
    m = drop_year_sentinel(master_for_valuation(spark, data_dir))
    before = m.select(F.lit("before").alias("side"), F.col(ODO).alias("x"))
    after = impute_odometer(m, lk.odometer_defaults).select(F.lit("after").alias("side"), F.col(ODO).alias("x"))
    return before.unionByName(after).groupBy("side").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("x").isNull()).alias("nulls"), F.avg("x").alias("mean")
    )


def unmatched_vins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles with no body-style segment, hence no valuation."""
    vins = read_table(spark, data_dir, "policy_vehicles").select("vin").where(F.col("vin").isNotNull()).distinct()
    seg = read_table(spark, data_dir, "vin_segments").groupBy(F.col("VIN").alias("vin")).agg(
        F.count(SEGMENT).alias("_nonnull_segments")
    )
    j = vins.join(seg, "vin", "left")
    agg = j.agg(
        F.count(F.lit(1)).alias("distinct_vins"),
        F.count_if(F.col("_nonnull_segments").isNull()).alias("unmatched"),
        F.count_if(F.col("_nonnull_segments") == F.lit(0)).alias("null_segment_vins"),
    )
    return agg.select(
        "distinct_vins",
        "unmatched",
        F.round(F.lit(100.0) * F.col("unmatched") / F.col("distinct_vins"), 4).alias("unmatched_pct"),
        "null_segment_vins",
    )


def missing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zeros, NULLs and empty strings in the valuation inputs."""
    from ratecraft.sources.tables import read_master

    m = read_master(spark, data_dir)
    numeric = ["cef_est_curr_mi_grp_imps", "dml_year_imps", "vc_msrp_impa", "zip"]
    strings = ["st_raw", "dml_make_raw"]
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in numeric:
        aggs += [F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"), F.count_if(F.col(c) == F.lit(0)).alias(f"{c}__zeros")]
    for c in strings:
        aggs += [F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"), F.count_if(F.col(c) == F.lit("")).alias(f"{c}__empty")]
    wide = m.agg(*aggs)
    rows = []
    for c in numeric + strings:
        is_num = c in numeric
        nulls = F.col(f"{c}__nulls")
        zeros = F.col(f"{c}__zeros") if is_num else F.lit(None).cast("long")
        empty = F.lit(0).cast("long") if is_num else F.col(f"{c}__empty")
        issues = nulls + empty + (zeros if c == ODO else F.lit(0))
        rows.append(F.struct(
            F.lit(c).alias("column_name"), F.col("rows"), nulls.alias("nulls"), zeros.alias("zeros"),
            empty.alias("empty"), issues.cast("long").alias("issues"),
            F.round(F.lit(100.0) * issues / F.col("rows"), 4).alias("issue_pct"),
        ))
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def lookup_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys, duplicates, NULLs and master coverage of each valuation lookup; fails on an empty lookup."""
    from ratecraft.functions.columns import clip, vehicle_age

    master = read_table(spark, data_dir, "policy_vehicles")
    zips = read_table(spark, data_dir, "zip_density").where(
        F.col("geo_pop_density").isNotNull() & ~F.isnan("geo_pop_density"))
    ages = master.where(~F.col("dml_year_imps").eqNullSafe(F.lit(-999.0)) & ~F.isnan("dml_year_imps")).select(
        clip(vehicle_age("dml_year_imps"), 0.0, 25.0).alias("k"))
    specs = [
        ("vin_segments", read_table(spark, data_dir, "vin_segments"), "VIN", master.select(F.col("vin").alias("k"))),
        ("odometer_defaults", read_table(spark, data_dir, "odometer_defaults"), "CALC_VEH_AGE", ages),
        ("state_defaults", read_table(spark, data_dir, "state_defaults"), "BSST", None),
        ("zip_density", zips, "zip", master.select(F.col("zip").alias("k"))),
    ]
    out = []
    for name, table, key, master_keys in specs:
        others = [c for c in table.columns if c != key]
        per_key = table.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("k")).agg(
            F.count(F.lit(1)).alias("n"),
            F.count_distinct(F.struct(*[F.col(c) for c in others])).alias("nv"),
        )
        # Each statistic is one number; they are fetched and assembled into the report.
        stats = table.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(key).isNull()).alias("null_keys")).first()
        if stats["rows"] == 0:
            raise ValueError(f"lookup {name} is empty")
        dups = per_key.agg(F.count_if(F.col("n") > 1).alias("d"), F.count_if(F.col("nv") > 1).alias("c")).first()
        missing = None
        if master_keys is not None:
            mk = master_keys.where(F.col("k").isNotNull()).distinct()
            lk_keys = per_key.select(F.col("k").cast(master_keys.schema["k"].dataType).alias("k"))
            missing = mk.join(lk_keys, "k", "left_anti").count()
        out.append((name, stats["rows"], stats["null_keys"], dups["d"], dups["c"], missing))
    schema = ("lookup string, rows bigint, null_keys bigint, dup_keys bigint, conflicting_keys bigint, "
              "master_keys_missing bigint")
    return spark.createDataFrame(out, schema)


def key_overlap(spark: SparkSession, data_dir: str, examples: int = 10) -> DataFrame:
    """Distinct VIN overlap of master and segment lookup, with the smallest examples."""
    a = read_table(spark, data_dir, "policy_vehicles").select(F.col("vin").alias("k")).where(F.col("k").isNotNull()).distinct()
    b = read_table(spark, data_dir, "vin_segments").select(F.col("VIN").alias("k")).where(F.col("k").isNotNull()).distinct()
    tagged = a.withColumn("in_a", F.lit(True)).join(b.withColumn("in_b", F.lit(True)), "k", "full")
    side = (
        F.when(F.col("in_a").isNotNull() & F.col("in_b").isNotNull(), F.lit("common"))
        .when(F.col("in_a").isNotNull(), F.lit("only_master"))
        .otherwise(F.lit("only_lookup"))
    )
    tagged = tagged.withColumn("side", side)
    ex = smallest_per_group(tagged, "side", "k", examples).groupBy("side").agg(
        F.sort_array(F.collect_list("k")).alias("examples"))
    cnt = tagged.groupBy("side").agg(F.count(F.lit(1)).alias("count"))
    sides = spark.createDataFrame([("common",), ("only_master",), ("only_lookup",)], "side string")
    return sides.join(cnt, "side", "left").join(ex, "side", "left").select(
        "side", F.coalesce(F.col("count"), F.lit(0)).alias("count"),
        F.coalesce(F.col("examples"), F.array().cast("array<string>")).alias("examples"),
    )




def fill_report(valued: DataFrame) -> DataFrame:
    """Per segment and input (odometer, state, density): valued rows that lacked it, and how many of them were filled."""
    inputs = {"odometer": ("ODOMETER_IMP_FLAG", ODO), "state": ("STATE_IMP_FLAG", "st_raw"), "density": ("POP_DENSITY_IMP_FLAG", "geo_pop_density_ntile")}
    counts = valued.groupBy(SEGMENT).agg(F.count(F.lit(1)).alias("rows"), *[c for name, (flag, value) in inputs.items() for c in (
        F.count_if(flag).alias(f"{name}_missing"), F.count_if(F.col(flag) & F.col(value).isNotNull()).alias(f"{name}_filled"))])
    rows = F.explode(F.array(*[F.struct(F.lit(n).alias("input"), "rows", F.col(f"{n}_missing").alias("missing"), F.col(f"{n}_filled").alias("filled"))
                               for n in inputs])).alias("r")
    return counts.select(SEGMENT, rows).select(SEGMENT, "r.*", (F.lit(100.0) * F.col("r.missing") / F.col("r.rows")).alias("missing_pct"))


def valuation_fill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many vehicles are valued on a filled-in odometer, state or density, per segment."""
    return fill_report(valuation(spark, data_dir))


def loose_spelling(c):
    """Outer blanks dropped, lower case, and blank, hyphen and underscore as one character."""
    return F.translate(F.lower(F.trim(c)), " -", "__")


def term_gaps(valued: DataFrame, models: DataFrame, terms: DataFrame) -> DataFrame:
    """States and makes of the valued rows against the indicators of their own model.

    A value without a term of exactly its spelling gets the model's term that differs in spelling only (the first by
    name), with the estimate that scoring leaves out.
    """
    suffix = len(glm.INDICATOR_SUFFIX)
    values = F.explode(F.array(*[F.struct(F.lit(v).alias("variable"), F.col(c).alias("value")) for v, c in (("STATE", "st_raw"), ("MAKE", "dml_make_raw"))]))
    known = valued.join(F.broadcast(models.select("model_key")), "model_key", "left_semi") if models.count() <= glm.MAX_BROADCAST_MODELS \
        else valued.join(models.select("model_key"), "model_key", "left_semi")
    seen = known.select("model_key", values.alias("v")).where("v.value != ''").groupBy("model_key", "v.variable", "v.value").agg(F.count(F.lit(1)).alias("records"))
    indicators = terms.where(F.endswith("term", F.lit(glm.INDICATOR_SUFFIX))).dropDuplicates(["model_key", "term"]).select(
        "model_key", F.substring_index("term", "_", 1).alias("variable"), "term", "estimate",
        F.expr(f"substring(term, locate('_', term) + 1, length(term) - locate('_', term) - {suffix})").alias("known"))
    exact = indicators.select("model_key", "variable", F.col("known").alias("value"), F.lit(True).alias("has_term"))
    loose = indicators.groupBy("model_key", "variable", loose_spelling("known").alias("loose")).agg(F.min(F.struct("term", "estimate")).alias("near"))
    found = seen.withColumn("loose", loose_spelling("value")).join(exact, ["model_key", "variable", "value"], "left").join(
        loose, ["model_key", "variable", "loose"], "left").withColumn("has_term", F.coalesce("has_term", F.lit(False)))
    return found.select("model_key", "variable", "value", "records", "has_term", F.when(~F.col("has_term"), F.col("near.term")).alias("loose_term"),
                        F.when(~F.col("has_term"), F.col("near.estimate")).alias("lost_estimate"))


def glm_term_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """States and makes that a depreciation model knows but ignores because the master spells them differently."""
    return term_gaps(valuation(spark, data_dir), read_table(spark, data_dir, "glm_models"), read_table(spark, data_dir, "glm_terms"))
