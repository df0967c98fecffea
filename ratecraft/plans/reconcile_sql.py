"""Reference SQL (DuckDB dialect) for join reports, the master ingest and feature detection, used by the tests."""

from pyspark.sql import types as T

from ratecraft.sources.schemas import POLICY_VEHICLES

JOIN_REPORT = """
WITH a AS (SELECT vin AS k, count(*) AS cm FROM policy_vehicles GROUP BY vin),
b AS (SELECT VIN AS k, count(*) AS ca FROM vin_segments GROUP BY VIN),
j AS (SELECT COALESCE(a.k, b.k) AS k, a.cm, b.ca, a.k IS NOT NULL AND b.k IS NOT NULL AS matched FROM a FULL JOIN b ON a.k = b.k),
s AS (
  SELECT (SELECT count(*) FROM policy_vehicles) AS master_rows, (SELECT count(*) FROM vin_segments) AS aux_rows,
         sum(CASE WHEN matched THEN cm * ca ELSE 0 END) AS out_rows,
         count(*) FILTER (WHERE k IS NOT NULL AND cm IS NOT NULL AND ca IS NULL) AS keys_only_master,
         count(*) FILTER (WHERE k IS NOT NULL AND ca IS NOT NULL AND cm IS NULL) AS keys_only_aux,
         count(*) FILTER (WHERE matched) AS keys_common
  FROM j
)
SELECT master_rows, aux_rows, CAST(out_rows AS BIGINT) AS out_rows,
       CAST(master_rows - out_rows AS BIGINT) AS dropped_master, CAST(aux_rows - out_rows AS BIGINT) AS dropped_aux,
       round(100.0 * (master_rows - out_rows) / master_rows, 4) AS dropped_master_pct,
       round(100.0 * (aux_rows - out_rows) / aux_rows, 4) AS dropped_aux_pct,
       keys_only_master, keys_only_aux, keys_common,
       (SELECT count(*) FROM policy_vehicles p WHERE p.vin IS NULL OR p.vin NOT IN (SELECT VIN FROM vin_segments WHERE VIN IS NOT NULL))
         AS unmatched_master_rows
FROM s
"""

_CURRENT = """(
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY vin_date ORDER BY loaded_at DESC) AS rn FROM policy_vehicles
  ) WHERE rn = 1
)"""

_JOINED_COLUMNS = [f.name for f in POLICY_VEHICLES.fields] + ["BODY_STYLE_SEGMENT_BODY_TYPE", "model_key"]
_DOUBLES = {f.name for f in POLICY_VEHICLES.fields if isinstance(f.dataType, T.DoubleType)}


def _missing(c: str) -> str:
    # NaN counts as missing, as NULL does.
    return f'("{c}" IS NULL OR isnan("{c}"))' if c in _DOUBLES else f'"{c}" IS NULL'


JOIN_HEALTH = f"""
WITH j AS (
  SELECT m.*, s.seg AS BODY_STYLE_SEGMENT_BODY_TYPE,
         replace(replace(replace(s.seg, ' ', '_'), '_(', '_'), ')', '') || '_GLM' AS model_key
  FROM {_CURRENT} m LEFT JOIN (SELECT DISTINCT VIN, BODY_STYLE_SEGMENT_BODY_TYPE AS seg FROM vin_segments) s ON m.vin = s.VIN
),
n AS (SELECT (SELECT count(*) FROM {_CURRENT}) AS rows_in, count(*) AS rows_out, count(DISTINCT vin_date) AS keys FROM j),
c AS ({" UNION ALL ".join(f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {_missing(c)}) AS nulls FROM j" for c in _JOINED_COLUMNS)})
SELECT c."column", c.nulls, n.rows_in, n.rows_out, n.rows_out - n.keys AS surplus_keys, n.rows_out > n.rows_in AS fan_out,
       n.rows_out / n.rows_in AS ratio
FROM c, n
"""

MASTER_INGEST = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY vin_date ORDER BY loaded_at DESC) AS rn,
         count(DISTINCT loaded_at) OVER (PARTITION BY vin_date) AS nv
  FROM policy_vehicles
)
SELECT vin_date, vin, policyid, eff_date, vehicle_type,
       nullif(upper(trim(st_raw)), '') AS st_raw, nullif(upper(trim(insstate)), '') AS insstate, trim(dml_make_raw) AS dml_make_raw,
       CASE WHEN isnan(cef_est_curr_mi_grp_imps) THEN NULL ELSE cef_est_curr_mi_grp_imps END AS cef_est_curr_mi_grp_imps,
       CASE WHEN isnan(ee_bi_raw) THEN NULL ELSE ee_bi_raw END AS ee_bi_raw, loaded_at,
       CAST(nv AS INTEGER) AS n_versions, nv > 1 AS is_corrected
FROM r WHERE rn = 1
"""

_LEVEL_COLUMNS = [f for f in POLICY_VEHICLES.fields if isinstance(f.dataType, (T.IntegerType, T.LongType, T.DoubleType))]


def _level_part(f) -> str:
    x = f'"{f.name}"'
    if isinstance(f.dataType, T.DoubleType):
        x = f"CASE WHEN isnan({x}) THEN NULL ELSE {x} END"
    return (f"SELECT '{f.name}' AS column_name, count(DISTINCT {x}) AS n_distinct, CAST(min({x}) AS DOUBLE) AS min_val, "
            f"CAST(max({x}) AS DOUBLE) AS max_val, "
            f"COALESCE(count({x}) > 0 AND count(DISTINCT {x}) <= 7 AND min({x}) >= 0 AND max({x}) <= 5, false) AS is_0_5 "
            f"FROM policy_vehicles")


DETECT_LEVELS = "\nUNION ALL\n".join(_level_part(f) for f in _LEVEL_COLUMNS)

CARDINALITY_GUARD = """
WITH c AS (SELECT column_name FROM column_exclusions)
""" + "\nUNION ALL\n".join(
    f"SELECT '{f.name}' AS column_name, count(DISTINCT \"{f.name}\") AS n_distinct, count(DISTINCT \"{f.name}\") > 100 AS skip_one_hot "
    f"FROM policy_vehicles WHERE '{f.name}' NOT IN (SELECT column_name FROM c) HAVING '{f.name}' NOT IN (SELECT column_name FROM c)"
    for f in POLICY_VEHICLES.fields if isinstance(f.dataType, T.StringType)
)
