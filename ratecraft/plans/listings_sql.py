"""Reference SQL (DuckDB dialect) for the listing queries and the model evaluation, used by the tests."""

from ratecraft.functions.columns import US_STATES

_STATES = ", ".join(f"'{s}'" for s in US_STATES)

LISTING_PREP = f"""
WITH l AS (
  SELECT listing_id, BODY_STYLE_SEGMENT_BODY_TYPE, REC_CNT, SELLER_POSTAL_CODE,
         CASE WHEN isnan(LIST_PRICE) THEN NULL ELSE LIST_PRICE END AS lp,
         CASE WHEN isnan(MSRP) THEN NULL ELSE MSRP END AS msrp,
         CASE WHEN isnan(ODOMETER) THEN NULL ELSE ODOMETER END AS odo, YEAR, MAKE,
         trim(split_part(COALESCE(nullif(FIFTHPLUS_TITLE_REG_STATE, '.'), nullif(FOURTH_TITLE_REG_STATE, '.'),
              nullif(THIRD_TITLE_REG_STATE, '.'), nullif(SECOND_TITLE_REG_STATE, '.'), nullif(FIRST_TITLE_REG_STATE, '.')),
              '|', 1)) AS STATE
  FROM listings
),
k AS (
  SELECT listing_id, BODY_STYLE_SEGMENT_BODY_TYPE, REC_CNT,
         CASE WHEN lp / msrp < 0.0001 THEN 0.0001 WHEN lp / msrp > 2 THEN 2.0 ELSE lp / msrp END AS dep_factor,
         ceil(CASE WHEN odo > 200000 THEN 200000.0 ELSE odo END / 5000.0) * 5000.0 AS ODOMETER_BAND,
         CAST(2026 - YEAR AS INTEGER) AS CALC_VEH_AGE, STATE,
         replace(replace(MAKE, ' ', '_'), '-', '_') AS MAKE_NORM,
         CASE WHEN SELLER_POSTAL_CODE = '.' THEN NULL ELSE TRY_CAST(substr(SELLER_POSTAL_CODE, 1, 5) AS BIGINT) END AS zip
  FROM l WHERE msrp IS NOT NULL AND msrp <> 0 AND lp IS NOT NULL AND STATE IN ({_STATES})
),
zt AS (
  SELECT zip, arg_max(geo_pop_density, census_year) AS dens FROM zip_density
  WHERE census_year = 2023 AND geo_pop_density IS NOT NULL AND NOT isnan(geo_pop_density) GROUP BY zip
),
zw AS (SELECT zt.zip, zt.dens, COALESCE(c.n, 0) AS w FROM zt
       LEFT JOIN (SELECT zip, count(*) AS n FROM k WHERE zip IS NOT NULL GROUP BY zip) c ON zt.zip = c.zip),
zc AS (SELECT zip, sum(w) OVER (ORDER BY dens, zip ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cw,
              sum(w) OVER () AS tw FROM zw),
zp AS (SELECT zip, CASE WHEN tw > 0 THEN round_even(CAST(cw AS DOUBLE) / CAST(tw AS DOUBLE) * 100, 0) / 100 * 100
                        ELSE 50.0 END AS pct FROM zc)
SELECT k.listing_id, k.BODY_STYLE_SEGMENT_BODY_TYPE, k.dep_factor, k.ODOMETER_BAND, k.CALC_VEH_AGE, k.STATE, k.MAKE_NORM,
       COALESCE(zp.pct, 50.0) AS geo_pop_density_ntile, k.REC_CNT
FROM k LEFT JOIN zp ON k.zip = zp.zip
"""

COMPLETE_ROWS = """
SELECT listing_id, NOT (
  listing_id IS NULL OR VIN IS NULL OR BODY_STYLE_SEGMENT_BODY_TYPE IS NULL OR MAKE IS NULL OR YEAR IS NULL
  OR ODOMETER IS NULL OR isnan(ODOMETER) OR MSRP IS NULL OR isnan(MSRP) OR LIST_PRICE IS NULL OR isnan(LIST_PRICE)
  OR SELLER_POSTAL_CODE IS NULL OR FIRST_TITLE_REG_STATE IS NULL OR SECOND_TITLE_REG_STATE IS NULL
  OR THIRD_TITLE_REG_STATE IS NULL OR FOURTH_TITLE_REG_STATE IS NULL OR FIFTHPLUS_TITLE_REG_STATE IS NULL
  OR REC_CNT IS NULL OR listed_on IS NULL) AS complete
FROM listings
"""

SCORED = f"""(
  WITH p AS ({LISTING_PREP}),
  t AS (SELECT DISTINCT model_key, term, estimate FROM glm_terms),
  mdl AS (
    SELECT g.model_key, g.intercept, COALESCE(g.link, 'log') AS link,
           COALESCE(CASE WHEN isnan(g.rebase_factor) THEN NULL ELSE g.rebase_factor END, 1.0) AS rebase,
           max(CASE WHEN t.term = 'ODOMETER' THEN t.estimate END) AS b_odo,
           max(CASE WHEN t.term = 'geo_pop_density_ntile' THEN t.estimate END) AS b_dens,
           max(CASE WHEN t.term = 'CALC_VEH_AGE' THEN t.estimate END) AS b_age
    FROM glm_models g LEFT JOIN t ON t.model_key = g.model_key GROUP BY ALL
  ),
  e AS (
    SELECT p.*, mdl.link, mdl.rebase,
           mdl.intercept
           + CASE WHEN b_odo IS NULL THEN 0.0 ELSE b_odo * ODOMETER_BAND END
           + CASE WHEN b_dens IS NULL THEN 0.0 ELSE b_dens * geo_pop_density_ntile END
           + CASE WHEN b_age IS NULL THEN 0.0 ELSE b_age * CALC_VEH_AGE END
           + (COALESCE(ts.estimate, 0.0) + COALESCE(tm.estimate, 0.0)) AS eta
    FROM p
    JOIN mdl ON mdl.model_key = replace(replace(replace(p.BODY_STYLE_SEGMENT_BODY_TYPE, ' ', '_'), '_(', '_'), ')', '') || '_GLM'
    LEFT JOIN t ts ON ts.model_key = mdl.model_key AND ts.term = 'STATE_' || p.STATE || '[T.True]'
    LEFT JOIN t tm ON tm.model_key = mdl.model_key AND tm.term = 'MAKE_' || p.MAKE_NORM || '[T.True]'
  )
  SELECT listing_id, BODY_STYLE_SEGMENT_BODY_TYPE, CALC_VEH_AGE, ODOMETER_BAND, STATE, dep_factor AS act,
         rebase * CASE link WHEN 'log' THEN exp(eta) WHEN 'identity' THEN eta WHEN 'inverse' THEN 1.0 / eta END AS pred,
         CAST(REC_CNT AS DOUBLE) AS weight
  FROM e
)"""


def _lift(bins: int) -> str:
    return f"""(
  WITH s AS (SELECT * FROM {SCORED} WHERE pred IS NOT NULL),
  c AS (SELECT *, sum(weight) OVER (ORDER BY pred, listing_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                  / sum(weight) OVER () AS c FROM s)
  SELECT CAST(least(floor(round_even(c * 100, 0) / 100 * {bins}) + 1, {bins}) AS INTEGER) AS bin,
         sum(weight) AS weight, sum(weight * act) / sum(weight) AS act, sum(weight * pred) / sum(weight) AS pred
  FROM c GROUP BY 1
)"""


LIFT_TABLE = "SELECT * FROM " + _lift(10)

_OVERALL = f"(SELECT sum(weight * act) / sum(weight) FROM {SCORED} WHERE pred IS NOT NULL)"

MODEL_POWER = f"SELECT sum(weight * abs(pred / {_OVERALL} - 1)) / sum(weight) AS power FROM {_lift(50)}"

FIT_QUALITY = f"""
WITH l AS (SELECT *, {_OVERALL} AS ov FROM {_lift(50)}),
s AS (
  SELECT 1 - sum(weight * CASE WHEN act = 0 THEN 1.0 ELSE abs(pred / act - 1) END) / sum(weight) AS ratio,
         CASE WHEN max(ov) > 0 THEN 1 - sum(weight * abs(pred - act) / ov) / sum(weight) ELSE 0.0 END AS a,
         1 - sum(weight * CASE WHEN act > 1 THEN (CASE WHEN act = 0 THEN 1.0 ELSE abs(pred / act - 1) END)
                               ELSE abs(pred - act) END) / sum(weight) AS hybrid,
         greatest(1 - sum(weight * abs(ln(1 + pred) - ln(1 + act)) / 10) / sum(weight), 0.0) AS lg
  FROM l
)
SELECT 'ratio' AS metric, ratio AS score FROM s UNION ALL SELECT 'abs', a FROM s
UNION ALL SELECT 'norm_abs', a FROM s UNION ALL SELECT 'hybrid', hybrid FROM s UNION ALL SELECT 'log', lg FROM s
"""

REGRESSION_METRICS = f"""
WITH s AS (SELECT * FROM {SCORED} WHERE pred IS NOT NULL),
g AS (
  SELECT BODY_STYLE_SEGMENT_BODY_TYPE AS segment, count(*) AS rows, sqrt(avg((act - pred) ^ 2)) AS rmse,
         avg(abs(act - pred)) AS mae, sum((act - pred) ^ 2) AS sse, avg(act) AS m FROM s GROUP BY 1
  UNION ALL
  SELECT NULL, count(*), sqrt(avg((act - pred) ^ 2)), avg(abs(act - pred)), sum((act - pred) ^ 2), avg(act) FROM s
),
t AS (
  SELECT g.segment, sum((s.act - g.m) ^ 2) AS sst FROM g JOIN s ON s.BODY_STYLE_SEGMENT_BODY_TYPE = g.segment GROUP BY 1
  UNION ALL
  SELECT NULL, sum((act - (SELECT avg(act) FROM s)) ^ 2) FROM s
)
SELECT g.segment, g.rows, round(g.rmse, 6) AS rmse, round(g.mae, 6) AS mae,
       round(CASE WHEN t.sst = 0 THEN NULL ELSE 1 - g.sse / t.sst END, 6) AS r2
FROM g JOIN t ON g.segment IS NOT DISTINCT FROM t.segment
"""

RESIDUALS_BY_FEATURE = f"""
WITH s AS (SELECT * FROM {SCORED} WHERE pred IS NOT NULL),
lv AS (
  SELECT 'CALC_VEH_AGE' AS feature, CAST(CALC_VEH_AGE AS VARCHAR) AS band, act, pred, weight FROM s
  UNION ALL SELECT 'ODOMETER_BAND', CAST(ODOMETER_BAND AS VARCHAR), act, pred, weight FROM s
  UNION ALL SELECT 'STATE', STATE, act, pred, weight FROM s
)
SELECT feature, band, sum(weight) AS weight, sum(weight * act) / sum(weight) AS act, sum(weight * pred) / sum(weight) AS pred,
       (sum(weight * act) / sum(weight)) / (sum(weight * pred) / sum(weight)) AS ratio
FROM lv GROUP BY 1, 2
"""

GLM_MODEL_INGEST = """
SELECT t.model_key, t.term,
       CASE WHEN t.term LIKE '%[T.True]' THEN substr(t.term, 1, length(t.term) - 8) ELSE t.term END AS variable,
       t.term LIKE '%[T.True]' AS is_indicator, t.estimate, m.intercept, COALESCE(m.link, 'log') AS link_used,
       COALESCE(CASE WHEN isnan(m.rebase_factor) THEN NULL ELSE m.rebase_factor END, 1.0) AS rebase_used
FROM (SELECT DISTINCT model_key, term, estimate FROM glm_terms) t JOIN glm_models m ON t.model_key = m.model_key
"""

DEFAULTS_REFRESH = """
WITH rows AS (
  SELECT *, trim(split_part(coalesce(nullif(FIFTHPLUS_TITLE_REG_STATE, '.'), nullif(FOURTH_TITLE_REG_STATE, '.'),
    nullif(THIRD_TITLE_REG_STATE, '.'), nullif(SECOND_TITLE_REG_STATE, '.'), nullif(FIRST_TITLE_REG_STATE, '.')), '|', 1)) AS state
  FROM listings),
odometer AS (
  SELECT greatest(0, least(25, 2026 - YEAR)) AS age, count(*) AS n, sum(REC_CNT * ODOMETER) / sum(REC_CNT) AS value
  FROM rows WHERE YEAR IS NOT NULL AND ODOMETER IS NOT NULL AND NOT isnan(ODOMETER) AND ODOMETER <> 0 GROUP BY 1),
weights AS (
  SELECT BODY_STYLE_SEGMENT_BODY_TYPE AS segment, state, count(*) AS n, sum(REC_CNT) AS w FROM rows
  WHERE list_contains(string_split('AL AK AZ AR CA CO CT DE FL GA HI ID IL IN IA KS KY LA ME MD MA MI MN MS MO MT NE NV NH NJ NM NY NC ND OH OK OR PA RI SC SD TN TX UT VT VA WA WV WI WY', ' '), state)
  GROUP BY 1, 2),
best AS (
  SELECT segment, sum(n) OVER (PARTITION BY segment) AS n, state, row_number() OVER (PARTITION BY segment ORDER BY w DESC, state) AS place
  FROM weights)
SELECT 'odometer' AS lookup, CAST(coalesce(age, CALC_VEH_AGE) AS VARCHAR) AS key, coalesce(n, 0) AS n_listings,
  value AS odometer_new, ODOMETER_mean AS odometer_old, NULL AS state_new, NULL AS state_old
FROM odometer FULL JOIN odometer_defaults ON age = CALC_VEH_AGE
UNION ALL
SELECT 'state', coalesce(segment, BSST), coalesce(n, 0), NULL, NULL, state, STATE_mode
FROM (SELECT * FROM best WHERE place = 1) FULL JOIN state_defaults ON segment = BSST
"""
