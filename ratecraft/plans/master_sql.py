"""Reference SQL (DuckDB) of the master audits and rating reports."""

CURRENT = """
current AS (
  SELECT * FROM policy_vehicles QUALIFY row_number() OVER (PARTITION BY vin_date ORDER BY loaded_at DESC) = 1)"""

_NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

NUMERIC_TEXT_FEATURES = f"""
WITH {CURRENT}
SELECT vin_date,
  CASE WHEN regexp_matches(driver_age_raw, '{_NUMBER}') THEN CAST(trim(driver_age_raw) AS DOUBLE) END AS driver_age,
  CASE WHEN regexp_matches(prior_carrier_years_raw, '{_NUMBER}') THEN CAST(trim(prior_carrier_years_raw) AS DOUBLE) END AS prior_carrier_years
FROM current"""

RECORD_KEY_AUDIT = """
WITH keys AS (
  SELECT vin_date, count(*) AS n_rows, count(DISTINCT policyid) AS n_policies,
    bool_or(split_part(vin_date, '_', 1) IS DISTINCT FROM vin) AS vin,
    bool_or(NOT contains(vin_date, '_') OR substr(vin_date, instr(vin_date, '_') + 1) IS DISTINCT FROM strftime(eff_date, '%Y%m%d')) AS date
  FROM policy_vehicles GROUP BY 1)
SELECT vin_date, 'vin' AS problem, n_rows, n_policies FROM keys WHERE vin
UNION ALL SELECT vin_date, 'date', n_rows, n_policies FROM keys WHERE date
UNION ALL SELECT vin_date, 'policies', n_rows, n_policies FROM keys WHERE n_policies > 1"""

_COVERAGES = {"bi": ("ee_bi_imps", "incurred_raw_bi_imps"), "pd": ("ee_pd_imps", "incurred_raw_pd_imps"), "pip": ("ee_pip_imps", "incurred_raw_pip_imps"),
              "coll": ("ee_coll_imp_imps", "incurred_raw_coll_imps"), "comp": ("ee_comp_imps", "incurred_raw_comp_imps")}
_FEATURES = ["vehicle_type", "dml_model_raw", "credit_tier", "garage_type", "driver_age_raw", "prior_carrier_years_raw", "vc_lane_keep_assist_raw",
             "vc_blind_spot_monitor_raw", "vc_adaptive_cruise_raw", "vc_rear_camera_raw", "vc_heated_seats_raw", "vc_remote_start_raw",
             "vc_rain_sensing_wipers_raw", "vc_keyless_entry_cal", "vc_doors_raw", "vc_seating_rows_raw", "driver_male_ind", "married_ind",
             "business_use_ind", "garaged_ind", "num_minor_viol_raw", "late_payments_raw"]
_CELLS = " UNION ALL ".join(
    f"SELECT '{f}' AS feature, CAST({f} AS VARCHAR) AS level, '{c}' AS coverage, {ee} AS e, {inc} AS i FROM current"
    for f in _FEATURES for c, (ee, inc) in _COVERAGES.items())

ONE_WAY_RELATIVITIES = f"""
WITH {CURRENT}, cells AS ({_CELLS}),
levels AS (SELECT feature, level, coverage, count(*) AS records, sum(e) AS ee, sum(i) AS incurred FROM cells GROUP BY ALL),
whole AS (SELECT coverage, sum(incurred) / nullif(sum(ee), 0) AS pp FROM levels WHERE feature = 'vehicle_type' GROUP BY 1)
SELECT feature, level, l.coverage, records, ee, incurred, CASE WHEN ee > 0 THEN incurred / ee END AS pp,
  CASE WHEN ee > 0 THEN incurred / ee END / nullif(w.pp, 0) AS relativity
FROM levels l JOIN whole w USING (coverage)"""

_MEASURES = " UNION ALL ".join(
    f"SELECT term_year, '{c}' AS coverage, known_year, count(vin_date) AS records, coalesce(sum({ee}), 0) AS ee, coalesce(sum({inc}), 0) AS incurred "
    f"FROM snapshots GROUP BY ALL" for c, (ee, inc) in _COVERAGES.items())

LOSS_DEVELOPMENT = f"""
WITH ends AS (SELECT unnest(range(2019, (SELECT max(year(loaded_at AT TIME ZONE 'UTC')) FROM policy_vehicles) + 1)) AS known_year),
terms AS (SELECT DISTINCT year(eff_date) AS term_year FROM policy_vehicles),
known AS (
  SELECT known_year, p.* FROM ends JOIN policy_vehicles p ON year(loaded_at AT TIME ZONE 'UTC') <= known_year
  QUALIFY row_number() OVER (PARTITION BY known_year, vin_date ORDER BY loaded_at DESC) = 1),
snapshots AS (
  SELECT t.term_year, e.known_year, k.* EXCLUDE (known_year) FROM terms t JOIN ends e ON e.known_year >= t.term_year
  LEFT JOIN known k ON k.known_year = e.known_year AND year(k.eff_date) = t.term_year),
measures AS ({_MEASURES})
SELECT term_year, coverage, known_year, records, ee, incurred, CASE WHEN ee > 0 THEN incurred / ee END AS pp,
  incurred / nullif(lag(incurred) OVER (PARTITION BY term_year, coverage ORDER BY known_year), 0) AS growth
FROM measures"""
