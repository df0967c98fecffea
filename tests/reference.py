"""Helpers comparing a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ["policy_vehicles", "vin_segments", "listings", "odometer_defaults", "state_defaults", "zip_density",
          "glm_models", "glm_terms", "split_targets", "feature_strategies", "column_exclusions"]


def run_sql(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, (dt.datetime, dt.date)):
        return pd.Timestamp(v).isoformat()
    if type(v).__module__ == "numpy":
        if hasattr(v, "tolist"):
            v = v.tolist()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df: pd.DataFrame) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in df.itertuples(index=False)), key=repr)


def assert_same(spark_df, sql: str, data_dir: str) -> None:
    got = spark_df.toPandas()
    want = run_sql(sql, data_dir)
    assert list(got.columns) == list(want.columns)
    a, b = rows_of(got), rows_of(want)
    assert len(a) == len(b)
    assert a == b, (sorted(set(a) - set(b), key=repr)[:3], sorted(set(b) - set(a), key=repr)[:3])
