"""Depreciation offset: what is each insured vehicle worth today?

Current master rows are matched to their body-style segment, the odometer,
garaging state and zip density percentile are filled in, and each row is
scored with its segment's depreciation GLM. The job writes the offset table
and, per segment, the rows whose factor exceeds the review threshold.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratecraft.operators import glm
from ratecraft.operators.impute import (
    SEGMENT,
    YEAR_SENTINEL,
    attach_percentile,
    density_percentile,
    drop_year_sentinel,
    fill_density,
    impute_odometer,
    impute_state,
    segment_lookup,
    state_means_from_counts,
    state_zip_counts,
    zip_table,
)
from ratecraft.functions.columns import segment_key
from ratecraft.sources.tables import latest_version, nans_to_nulls, new_output_dir, read_table

OFFSET_COLUMNS = [
    "vin_date",
    "vin",
    SEGMENT,
    "cef_est_curr_mi_grp_imps",
    "ODOMETER_IMP_FLAG",
    "geo_pop_density_ntile",
    "POP_DENSITY_IMP_FLAG",
    "CALC_VEH_AGE",
    "st_raw",
    "vc_msrp_impa",
    "Dep_factor",
    "veh_value_dep",
]
QUARANTINE_THRESHOLD = 1.3
# Master columns the valuation needs; the scan reads only these.
INPUT_COLUMNS = [
    "vin_date", "vin", "loaded_at", "dml_year_imps", "cef_est_curr_mi_grp_imps",
    "st_raw", "dml_make_raw", "zip", "vc_msrp_impa",
]


@dataclass
class Lookups:
    vin_segments: DataFrame
    odometer_defaults: DataFrame
    state_defaults: DataFrame
    zip_density: DataFrame
    glm_models: DataFrame
    glm_terms: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Lookups":
        names = ("vin_segments", "odometer_defaults", "state_defaults", "zip_density", "glm_models", "glm_terms")
        return cls(*[read_table(spark, data_dir, n) for n in names])


def master_for_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current master rows, projected to the valuation inputs before the dedupe shuffle."""
    m = nans_to_nulls(read_table(spark, data_dir, "policy_vehicles").select(*INPUT_COLUMNS))
    return latest_version(m)


def valuation_base(master: DataFrame, lk: Lookups) -> DataFrame:
    """Rows the valuation works on: sentinel years dropped, segment fan-out applied."""
    return segment_lookup(drop_year_sentinel(master), lk.vin_segments)


def value_vehicles(base: DataFrame, lk: Lookups, percentiles: DataFrame | None = None,
                   state_means: DataFrame | None = None) -> DataFrame:
    """Impute odometer, state and density, then score the segment GLM.

    ``percentiles`` and ``state_means`` may be frozen tables (stream scoring);
    by default both are derived from ``base``.
    """
    df = impute_odometer(base, lk.odometer_defaults)
    df = impute_state(df, lk.state_defaults)
    if percentiles is None or state_means is None:
        # One pass over the records gives (state, zip) counts; zip weights and state means both derive from it.
        # Both derived tables are small (states x zips, zips) and are used twice; keep them.
        cells = state_zip_counts(df).persist(StorageLevel.MEMORY_AND_DISK)
        if percentiles is None:
            percentiles = density_percentile(zip_table(lk.zip_density), cells, weight="n").persist(
                StorageLevel.MEMORY_AND_DISK)
        if state_means is None:
            state_means = state_means_from_counts(cells, percentiles)
    df = fill_density(attach_percentile(df, percentiles), state_means)
    table = glm.scoring_table(lk.glm_models, lk.glm_terms)
    df = glm.score(df, table, "cef_est_curr_mi_grp_imps", "geo_pop_density_ntile", "CALC_VEH_AGE",
                   "st_raw", "dml_make_raw")
    return df.withColumn("veh_value_dep", F.col("vc_msrp_impa") * F.col("Dep_factor"))


def valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lazy valuation of every current record: offset columns plus model key and flags."""
    lk = Lookups.read(spark, data_dir)
    base = valuation_base(master_for_valuation(spark, data_dir), lk)
    return value_vehicles(base, lk)


@dataclass
class OffsetRun:
    offset_path: str
    quarantine_path: str
    counts: dict = field(default_factory=dict)


def run_offset_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   threshold: float = QUARANTINE_THRESHOLD) -> OffsetRun:
    """Write the offset table and the per-segment quarantine folders; report counts."""
    out_dir = out_dir or new_output_dir(spark, "offset")
    lk = Lookups.read(spark, data_dir)
    master = master_for_valuation(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    counts = master.agg(
        F.count(F.lit(1)).alias("current_rows"),
        F.count_if(F.col("dml_year_imps").eqNullSafe(F.lit(YEAR_SENTINEL))).alias("sentinel_year_rows"),
    ).first().asDict()
    base = valuation_base(master, lk).persist(StorageLevel.MEMORY_AND_DISK)
    valued = value_vehicles(base, lk).select(*OFFSET_COLUMNS, "model_key")
    offset_path = f"{out_dir}/offsets"
    quarantine_path = f"{out_dir}/quarantine"
    valued.select(*OFFSET_COLUMNS).write.mode("overwrite").parquet(offset_path)
    written = spark.read.parquet(offset_path)
    (
        written.where(F.col("Dep_factor") > F.lit(threshold))
        .withColumn("model_key", _model_key_col())
        .write.mode("overwrite")
        .partitionBy(SEGMENT)
        .parquet(quarantine_path)
    )
    base.unpersist()
    master.unpersist()
    counts["offset_rows"] = written.count()
    counts["sentinel_year_pct"] = (
        100.0 * counts["sentinel_year_rows"] / counts["current_rows"] if counts["current_rows"] else 0.0
    )
    return OffsetRun(offset_path, quarantine_path, counts)


def offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The offset table, written by the offset job."""
    return spark.read.parquet(run_offset_job(spark, data_dir).offset_path)


def _model_key_col():
    return segment_key(SEGMENT)


QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("vin_date", T.StringType()),
        T.StructField("vin", T.StringType()),
        T.StructField("cef_est_curr_mi_grp_imps", T.DoubleType()),
        T.StructField("ODOMETER_IMP_FLAG", T.BooleanType()),
        T.StructField("geo_pop_density_ntile", T.DoubleType()),
        T.StructField("POP_DENSITY_IMP_FLAG", T.BooleanType()),
        T.StructField("CALC_VEH_AGE", T.DoubleType()),
        T.StructField("st_raw", T.StringType()),
        T.StructField("vc_msrp_impa", T.DoubleType()),
        T.StructField("Dep_factor", T.DoubleType()),
        T.StructField("veh_value_dep", T.DoubleType()),
        T.StructField("model_key", T.StringType()),
        T.StructField(SEGMENT, T.StringType()),
    ]
)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Read the per-segment quarantine folders back; the segment comes from the folder name."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(path)
