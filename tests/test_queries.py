import duckdb
import pytest

from ratecraft.plans.valuation_queries import offset_job

TABLES = ["policy_vehicles", "vin_segments", "odometer_defaults", "state_defaults", "zip_density", "glm_models", "glm_terms"]


def _duck(sql, data_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _norm(row):
    return tuple(round(v, 6) if isinstance(v, float) else v for v in row)


def test_offset_job_on_odd_rows(spark, data_root):
    d = f"{data_root}/odd"
    rows = offset_job(spark, d).collect()
    assert all(r["geo_pop_density_ntile"] is None or 0 <= r["geo_pop_density_ntile"] <= 100 for r in rows)
    keys = [(r["vin_date"], r["BODY_STYLE_SEGMENT_BODY_TYPE"]) for r in rows]
    assert len(keys) == len(set(keys))
