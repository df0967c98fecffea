"""Reference SQL (DuckDB dialect) for the master-table profiles, used by the tests.

The per-column reports are generated from the declared master schema by one
rule per column, so each constant is a complete query.
"""

from pyspark.sql import types as T

from ratecraft.sources.schemas import POLICY_VEHICLES

CURRENT_MASTER = """(
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY vin_date ORDER BY loaded_at DESC) AS rn FROM policy_vehicles
  ) WHERE rn = 1
)"""

_NUMERIC = (T.IntegerType, T.LongType, T.DoubleType)


def _clean(f) -> str:
    c = f'"{f.name}"'
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if isinstance(f.dataType, T.DoubleType) else c


def _quality_part(f) -> str:
    x = _clean(f)
    num = isinstance(f.dataType, _NUMERIC)
    zero = f"count(*) FILTER (WHERE {x} = 0)" if num else "CAST(NULL AS BIGINT)"
    return (f"SELECT '{f.name}' AS \"column\", '{f.dataType.simpleString()}' AS dtype, count(*) AS total_rows, "
            f"count(*) FILTER (WHERE {x} IS NULL) AS nan_count, "
            f"round(100.0 * count(*) FILTER (WHERE {x} IS NULL) / count(*), 4) AS nan_pct, "
            f"{zero} AS zero_count, round(100.0 * {zero} / count(*), 4) AS zero_pct, "
            f"count(DISTINCT {x}) + CASE WHEN count(*) FILTER (WHERE {x} IS NULL) > 0 THEN 1 ELSE 0 END AS unique_values "
            f"FROM policy_vehicles")


QUALITY_REPORT = "\nUNION ALL\n".join(_quality_part(f) for f in POLICY_VEHICLES.fields)


def _describe_part(f) -> str:
    x = _clean(f)
    return (f"SELECT '{f.name}' AS \"column\", count({x}) AS count, count(*) - count({x}) AS missing, "
            f"avg({x}) AS mean, stddev_samp({x}) AS std, CAST(min({x}) AS DOUBLE) AS min, "
            f"quantile_cont({x}, 0.25) AS p25, quantile_cont({x}, 0.5) AS p50, quantile_cont({x}, 0.75) AS p75, "
            f"CAST(max({x}) AS DOUBLE) AS max FROM policy_vehicles")


DESCRIBE_COLUMNS = "\nUNION ALL\n".join(_describe_part(f) for f in POLICY_VEHICLES.fields if isinstance(f.dataType, _NUMERIC))

_COVERAGES = [("bi", "ee_bi_imps", "incurred_raw_bi_imps"), ("pd", "ee_pd_imps", "incurred_raw_pd_imps"),
              ("pip", "ee_pip_imps", "incurred_raw_pip_imps"), ("med", "ee_med_imps", "incurred_raw_med_cal_imps"),
              ("coll", "ee_coll_imp_imps", "incurred_raw_coll_imps"), ("comp", "ee_comp_imps", "incurred_raw_comp_imps")]

ZERO_INFLATION = "\nUNION ALL\n".join(
    f"SELECT vehicle_type, '{cov}' AS coverage, '{m}' AS measure, count(*) AS rows, count(*) FILTER (WHERE {c} = 0) AS zeros, "
    f"100.0 * count(*) FILTER (WHERE {c} = 0) / count(*) AS zero_pct, avg({c}) FILTER (WHERE {c} > 0) AS mean_positive "
    f"FROM {CURRENT_MASTER} GROUP BY vehicle_type"
    for cov, ee, inc in _COVERAGES for m, c in (("ee", ee), ("incurred", inc))
)

COVERAGE_RELATIONSHIP = f"""
WITH s AS (
  SELECT CASE WHEN stddev_samp(ee_bi_imps) = 0 OR stddev_samp(ee_pd_imps) = 0 THEN NULL
              ELSE covar_samp(ee_bi_imps, ee_pd_imps) / (stddev_samp(ee_bi_imps) * stddev_samp(ee_pd_imps)) END AS r,
         avg(ee_bi_imps - ee_pd_imps) AS mean_diff,
         100.0 * count(*) FILTER (WHERE ee_bi_imps = ee_pd_imps) / count(*) AS pct_equal,
         (sum(incurred_raw_bi_imps) + sum(incurred_raw_pd_imps)) / sum(ee_bi_imps) AS combined_pp
  FROM {CURRENT_MASTER}
)
SELECT r, mean_diff, pct_equal, combined_pp,
       CASE WHEN pct_equal > 90 THEN 'same' WHEN r > 0.95 THEN 'combine' ELSE 'separate' END AS verdict
FROM s
"""

PREPARE_TARGET = f"""
WITH t AS (
  SELECT vin_date, CASE WHEN ee_bi_imps = 0 THEN NULL ELSE incurred_raw_bi_imps / ee_bi_imps END AS pp_bi, ee_bi_imps AS weight
  FROM {CURRENT_MASTER}
)
SELECT vin_date, pp_bi, least(pp_bi, 100000.0) AS target, pp_bi > 100000 AS capped, weight FROM t WHERE pp_bi IS NOT NULL
"""

TARGET_PROFILE = f"""
SELECT count(*) AS rows, 100.0 * count(*) FILTER (WHERE target = 0) / count(*) AS zero_pct, avg(target) AS mean,
       stddev_samp(target) AS std, quantile_cont(target, 0.5) AS p50, quantile_cont(target, 0.75) AS p75,
       quantile_cont(target, 0.9) AS p90, quantile_cont(target, 0.95) AS p95, quantile_cont(target, 0.99) AS p99,
       count(*) FILTER (WHERE capped) AS at_cap
FROM ({PREPARE_TARGET})
"""

PICK_COLUMN = """
WITH s AS (
  SELECT 'st_raw' AS "column", 0 AS ord, count(*) FILTER (WHERE st_raw IS NULL OR st_raw = '') AS nulls,
         count(DISTINCT CASE WHEN st_raw <> '' THEN st_raw END) AS n_distinct FROM policy_vehicles
  UNION ALL
  SELECT 'insstate', 1, count(*) FILTER (WHERE insstate IS NULL OR insstate = ''),
         count(DISTINCT CASE WHEN insstate <> '' THEN insstate END) FROM policy_vehicles
)
SELECT "column", nulls, n_distinct,
       row_number() OVER (ORDER BY nulls, n_distinct DESC, ord) = 1 AS chosen
FROM s
"""

DROP_ZERO_EXPOSURE = f"""
SELECT vin_date, ee_bi_imps, ee_coll_imp_imps FROM {CURRENT_MASTER}
WHERE NOT (ee_bi_imps IS NOT DISTINCT FROM 0 OR ee_pd_imps IS NOT DISTINCT FROM 0 OR ee_pip_imps IS NOT DISTINCT FROM 0
           OR ee_coll_imp_imps IS NOT DISTINCT FROM 0 OR ee_comp_imps IS NOT DISTINCT FROM 0)
"""


def _text(f) -> str:
    c = f'"{f.name}"'
    if isinstance(f.dataType, T.DoubleType):
        return f"CAST(CASE WHEN isnan({c}) THEN NULL ELSE {c} + 0.0 END AS VARCHAR)"
    return f"CAST({c} AS VARCHAR)"


_BY_TYPE = (T.StringType, T.BooleanType, T.DateType)

# One row per column: non-null count, distinct non-null values, and whether the column is categorical.
CLASSIFY_COLUMNS = "\nUNION ALL\n".join(
    f"SELECT '{f.name}' AS \"column\", count({_clean(f)}) AS non_null, count(DISTINCT {_clean(f)}) AS n_distinct, "
    + ("true" if isinstance(f.dataType, _BY_TYPE) else
       f"(count({_clean(f)}) > 0 AND (count(DISTINCT {_clean(f)}) <= 20 "
       f"OR count(DISTINCT {_clean(f)}) / count({_clean(f)}) <= 0.05))")
    + " AS categorical FROM policy_vehicles"
    for f in POLICY_VEHICLES.fields
)

VALUE_COUNTS = f"""
WITH cls AS ({CLASSIFY_COLUMNS}),
lv AS ({" UNION ALL ".join(f"SELECT '{f.name}' AS \"column\", {_text(f)} AS value FROM policy_vehicles" for f in POLICY_VEHICLES.fields)}),
cnt AS (SELECT "column", value, count(*) AS count FROM lv GROUP BY ALL),
st AS (SELECT "column", count(value) AS n_distinct, COALESCE(sum(count) FILTER (WHERE value IS NULL), 0) AS missing
       FROM cnt GROUP BY "column"),
r AS (SELECT *, row_number() OVER (PARTITION BY "column" ORDER BY count DESC, value) AS rank FROM cnt WHERE value IS NOT NULL)
SELECT r."column", CAST(r.rank AS INTEGER) AS rank, r.value, r.count, st.n_distinct, CAST(st.missing AS BIGINT) AS missing
FROM r JOIN st ON r."column" = st."column" JOIN cls ON cls."column" = r."column"
WHERE cls.categorical AND r.rank <= 30
"""

_NUMERIC_FIELDS = [f for f in POLICY_VEHICLES.fields if isinstance(f.dataType, _NUMERIC)]

HISTOGRAM = f"""
WITH cls AS ({CLASSIFY_COLUMNS}),
lv AS ({" UNION ALL ".join(
    f"SELECT '{f.name}' AS \"column\", 'plain' AS variant, CAST({_clean(f)} AS DOUBLE) AS x FROM policy_vehicles "
    f"UNION ALL SELECT '{f.name}', 'log', CASE WHEN {_clean(f)} > -1 THEN log10(CAST({_clean(f)} AS DOUBLE) + 1) END "
    f"FROM policy_vehicles" for f in _NUMERIC_FIELDS)}),
v AS (SELECT lv.* FROM lv JOIN cls ON cls."column" = lv."column" WHERE NOT cls.categorical AND x IS NOT NULL),
rng AS (SELECT "column", variant, min(x) AS lo, max(x) AS hi FROM v GROUP BY ALL),
b AS (
  SELECT v."column", v.variant, rng.lo, (rng.hi - rng.lo) / 50.0 AS w,
         CASE WHEN rng.hi = rng.lo THEN 0 ELSE least(CAST(floor((x - rng.lo) / ((rng.hi - rng.lo) / 50.0)) AS INTEGER), 49) END AS bin
  FROM v JOIN rng ON v."column" = rng."column" AND v.variant = rng.variant
)
SELECT "column", variant, bin, lo + bin * w AS lower, count(*) AS count FROM b GROUP BY "column", variant, bin, lo, w
"""
