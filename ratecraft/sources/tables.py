"""Readers for the pricing tables and the current-master view.

All tables are Parquet files named ``<table>.parquet`` inside a data folder
that the caller passes in. Readers project early so Parquet column pruning and
filter pushdown reach the scan.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Coverage -> (earned exposure column, incurred loss column), imputed versions.
COVERAGES: dict[str, tuple[str, str]] = {
    "bi": ("ee_bi_imps", "incurred_raw_bi_imps"),
    "pd": ("ee_pd_imps", "incurred_raw_pd_imps"),
    "pip": ("ee_pip_imps", "incurred_raw_pip_imps"),
    "med": ("ee_med_imps", "incurred_raw_med_cal_imps"),
    "coll": ("ee_coll_imp_imps", "incurred_raw_coll_imps"),
    "comp": ("ee_comp_imps", "incurred_raw_comp_imps"),
}
# The same as delivered, with gaps.
RAW_COVERAGES: dict[str, tuple[str, str]] = {
    "bi": ("ee_bi_raw", "incurred_raw_bi_raw"),
    "pd": ("ee_pd_raw", "incurred_raw_pd_raw"),
    "pip": ("ee_pip_raw", "incurred_raw_pip_raw"),
    "med": ("ee_med_raw", "incurred_raw_med_raw"),
    "coll": ("ee_coll_imps", "incurred_raw_coll_raw"),
    "comp": ("ee_comp_raw", "incurred_raw_comp_raw"),
}
# Coverages used for fold balancing and analysis (medical payments is left out).
ANALYSIS_COVERAGES = ("bi", "pd", "pip", "coll", "comp")
# Coverages with claim counts.
CLAIM_COVERAGES = {"bi": "claim_count_bi", "pd": "claim_count_pd", "coll": "claim_count_coll"}

MASTER_KEY = "vin_date"
REQUIRED_MASTER_COLUMNS = ("vin_date", "vin", "policyid", "loaded_at") + tuple(
    c for pair in COVERAGES.values() for c in pair
)

NUMERIC_TYPES = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType, T.ByteType, T.DecimalType)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def nans_to_nulls(df: DataFrame) -> DataFrame:
    """Turn NaN into NULL in every floating column (NaN compares true in Spark)."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.when(F.isnan(f.name), F.lit(None).cast(f.dataType)).otherwise(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def read_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows of ``policy_vehicles`` with NaN read as NULL."""
    return nans_to_nulls(read_table(spark, data_dir, "policy_vehicles"))


def require_columns(df: DataFrame, cols, what: str = "input") -> None:
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required columns: {missing}")


def latest_version(df: DataFrame, key: str = MASTER_KEY, order_col: str = "loaded_at") -> DataFrame:
    """Keep the row with the latest ``order_col`` per ``key``.

    Rows equal in (key, order_col) are copies, so any of them may win. Written
    as ``row_number() = 1`` so that Catalyst plans a group limit on both sides
    of the shuffle (each task keeps one row per key before exchanging, which
    collapses repeats and defuses hot keys) and prunes the columns a caller
    does not use.
    """
    w = Window.partitionBy(key).orderBy(F.col(order_col).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == F.lit(1)).drop("_rn")


def current_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current master: latest ``loaded_at`` row per ``vin_date``."""
    return latest_version(read_master(spark, data_dir))


def utc(year: int, month: int = 1, day: int = 1) -> datetime:
    return datetime(year, month, day, tzinfo=timezone.utc)


def is_numeric(dt: T.DataType) -> bool:
    return isinstance(dt, NUMERIC_TYPES)


def work_dir(spark: SparkSession) -> str:
    """Shared folder for written tables and checkpoints: the session's checkpoint dir."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        try:
            d = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect has no SparkContext
            d = None
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; the jobs need a shared folder for their tables")
    return d.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared work dir for one run of one job."""
    return f"{work_dir(spark)}/ratecraft/{name}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Write ``df`` to the shared work dir and read it back, cutting lineage.

    A written table survives lost executors, unlike cached or locally
    checkpointed blocks.
    """
    path = new_output_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
