"""Valuation inputs: segment lookup and the odometer, state and density fills.

Lookups that are fixed in size (age -> odometer, segment -> state) are
broadcast after a row-count check; tables derived from the data (zip
percentiles, state means) are joined plainly so that adaptive execution picks
broadcast from their runtime size; the VIN -> segment lookup grows with the
data and is joined with a shuffle (AQE splits skewed VINs).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.functions.columns import clip, round_half_even, segment_key, vehicle_age
from ratecraft.operators.ordering import running_sum

SEGMENT = "BODY_STYLE_SEGMENT_BODY_TYPE"
YEAR_SENTINEL = -999.0
MAX_DEFAULT_AGE = 25
DEFAULT_PERCENTILE = 50.0
# Fixed-size lookups are broadcast only below this many rows.
MAX_LOOKUP_BROADCAST_ROWS = 5_000_000


def sized_broadcast(df: DataFrame, max_rows: int = MAX_LOOKUP_BROADCAST_ROWS) -> DataFrame:
    """Broadcast hint only after checking the row count."""
    return F.broadcast(df) if df.count() <= max_rows else df


def drop_year_sentinel(master: DataFrame, year_col: str = "dml_year_imps") -> DataFrame:
    """Drop rows whose model year is the unknown sentinel; NULL years stay."""
    return master.where(~F.col(year_col).eqNullSafe(F.lit(YEAR_SENTINEL)))


def segment_pairs(vin_segments: DataFrame) -> DataFrame:
    return vin_segments.select(F.col("VIN").alias("_vin"), F.col(SEGMENT)).distinct()


def segment_lookup(master: DataFrame, vin_segments: DataFrame) -> DataFrame:
    """Left join on vin = VIN to distinct (VIN, segment) pairs; add the model key."""
    pairs = segment_pairs(vin_segments)
    out = master.join(pairs, master["vin"] == pairs["_vin"], "left").drop("_vin")
    return out.withColumn("model_key", segment_key(SEGMENT))


def impute_odometer(
    df: DataFrame,
    defaults: DataFrame,
    year_col: str = "dml_year_imps",
    odo_col: str = "cef_est_curr_mi_grp_imps",
) -> DataFrame:
    """Add CALC_VEH_AGE and fill odometer 0/NULL with the mean for the (clipped) age."""
    d = defaults.select(F.col("CALC_VEH_AGE").cast("double").alias("_age_key"), F.col("ODOMETER_mean").alias("_odo_mean"))
    out = df.withColumn("CALC_VEH_AGE", vehicle_age(year_col))
    out = out.withColumn("ODOMETER_IMP_FLAG", F.col(odo_col).isNull() | (F.col(odo_col) == F.lit(0.0)))
    out = out.withColumn("_age_key_r", clip("CALC_VEH_AGE", 0.0, float(MAX_DEFAULT_AGE)))
    out = out.join(sized_broadcast(d), F.col("_age_key_r") == F.col("_age_key"), "left")
    out = out.withColumn(
        odo_col, F.when(F.col("ODOMETER_IMP_FLAG"), F.col("_odo_mean")).otherwise(F.col(odo_col))
    )
    return out.drop("_age_key_r", "_age_key", "_odo_mean")


def impute_state(df: DataFrame, defaults: DataFrame, state_col: str = "st_raw") -> DataFrame:
    """NULL or '' state takes the segment's modal state; other values are kept as they are."""
    d = defaults.select(F.col("BSST").alias("_bsst"), F.col("STATE_mode").alias("_state_mode"))
    out = df.withColumn("STATE_IMP_FLAG", F.col(state_col).isNull() | (F.col(state_col) == F.lit("")))
    out = out.join(sized_broadcast(d), F.col(SEGMENT) == F.col("_bsst"), "left")
    out = out.withColumn(
        state_col, F.when(F.col("STATE_IMP_FLAG"), F.col("_state_mode")).otherwise(F.col(state_col))
    )
    return out.drop("_bsst", "_state_mode")


def zip_table(zip_density: DataFrame, census_year: int | None = None) -> DataFrame:
    """One row per zip with a non-null density: the latest census year, or the given one."""
    z = zip_density.where(F.col("geo_pop_density").isNotNull() & ~F.isnan("geo_pop_density"))
    if census_year is not None:
        z = z.where(F.col("census_year") == F.lit(census_year))
    latest = z.groupBy("zip").agg(
        F.max_by(F.col("geo_pop_density"), F.col("census_year")).alias("geo_pop_density")
    )
    return latest


def density_percentile(zips: DataFrame, records: DataFrame, zip_col: str = "zip", weight: str | None = None) -> DataFrame:
    """Record-weighted percentile of zip density.

    Weight per zip = number of records (or the sum of ``weight``) with that
    zip, 0 if none. Zips are ordered by density then zip; c = running weight /
    total; percentile = round-half-even(c, 2) x 100; 50 for all when the total
    is 0. The records are aggregated to one row per zip before the join.
    """
    w = F.count(F.lit(1)) if weight is None else F.sum(weight)
    counts = records.where(F.col(zip_col).isNotNull()).groupBy(F.col(zip_col).alias("zip")).agg(w.alias("weight"))
    t = zips.join(counts, "zip", "left").withColumn("weight", F.coalesce(F.col("weight"), F.lit(0)).cast("long"))
    t = running_sum(t, ["geo_pop_density", "zip"], "weight", "_cum", total_out="_total")
    share = F.col("_cum").cast("double") / F.col("_total").cast("double")
    pct = F.when(F.col("_total") > F.lit(0), round_half_even(share, 2) * F.lit(100.0)).otherwise(F.lit(DEFAULT_PERCENTILE))
    pct = F.when(pct < F.lit(0.0), F.lit(0.0)).when(pct > F.lit(100.0), F.lit(100.0)).otherwise(pct)
    return t.select("zip", "geo_pop_density", "weight", pct.alias("geo_pop_density_ntile"))


def attach_percentile(df: DataFrame, percentiles: DataFrame, zip_col: str = "zip") -> DataFrame:
    """Join the zip percentile as ``_pct`` and set POP_DENSITY_IMP_FLAG before any fill."""
    p = percentiles.select(F.col("zip").alias("_pzip"), F.col("geo_pop_density_ntile").alias("_pct"))
    # One row per zip; AQE turns this into a broadcast from the runtime size.
    out = df.join(p, F.col(zip_col) == F.col("_pzip"), "left").drop("_pzip")
    return out.withColumn("POP_DENSITY_IMP_FLAG", F.col("_pct").isNull())


def state_density_means(with_pct: DataFrame, state_col: str = "st_raw") -> DataFrame:
    """Per-state mean of known percentiles; NULL states are left out."""
    return (
        with_pct.where(F.col(state_col).isNotNull() & F.col("_pct").isNotNull())
        .groupBy(F.col(state_col).alias("_st"))
        .agg(F.avg("_pct").alias("_st_mean"))
    )


def fill_density(with_pct: DataFrame, means: DataFrame, state_col: str = "st_raw") -> DataFrame:
    """Missing percentile -> the state's mean rounded half-even -> 50; fail outside [0, 100]."""
    # One row per state value; AQE broadcasts it from the runtime size.
    out = with_pct.join(means, F.col(state_col) == F.col("_st"), "left")
    filled = F.coalesce(F.col("_pct"), round_half_even("_st_mean"), F.lit(DEFAULT_PERCENTILE))
    checked = F.when(
        (filled < F.lit(0.0)) | (filled > F.lit(100.0)),
        F.raise_error(F.lit("density percentile outside [0, 100]")),
    ).otherwise(filled)
    return out.withColumn("geo_pop_density_ntile", checked.cast("double")).drop("_pct", "_st", "_st_mean")


def state_zip_counts(df: DataFrame, state_col: str = "st_raw", zip_col: str = "zip") -> DataFrame:
    """Records per (state, zip): one small aggregate that feeds both zip weights and state means."""
    return df.where(F.col(zip_col).isNotNull()).groupBy(F.col(state_col).alias("_st"), F.col(zip_col).alias("zip")).agg(
        F.count(F.lit(1)).alias("n"))


def state_means_from_counts(cells: DataFrame, percentiles: DataFrame) -> DataFrame:
    """Record-weighted mean percentile per state from (state, zip) counts; NULL states are left out."""
    p = percentiles.select("zip", F.col("geo_pop_density_ntile").alias("_p"))
    j = cells.where(F.col("_st").isNotNull()).join(p, "zip")
    return j.groupBy("_st").agg((F.sum(F.col("n") * F.col("_p")) / F.sum("n")).alias("_st_mean"))


def impute_density(df: DataFrame, percentiles: DataFrame, state_col: str = "st_raw", zip_col: str = "zip") -> DataFrame:
    """Attach the zip percentile; fill gaps with the state's rounded mean, then 50."""
    with_pct = attach_percentile(df, percentiles, zip_col)
    return fill_density(with_pct, state_density_means(with_pct, state_col), state_col)
