-- Overall pure premium and exposure weight per coverage over current master rows (DuckDB dialect).
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY vin_date ORDER BY loaded_at DESC) AS rn FROM policy_vehicles
  ) WHERE rn = 1
),
s AS (
  SELECT 'bi' AS coverage, sum(ee_bi_imps) AS ee, sum(incurred_raw_bi_imps) AS incurred FROM cur
  UNION ALL SELECT 'pd', sum(ee_pd_imps), sum(incurred_raw_pd_imps) FROM cur
  UNION ALL SELECT 'pip', sum(ee_pip_imps), sum(incurred_raw_pip_imps) FROM cur
  UNION ALL SELECT 'coll', sum(ee_coll_imp_imps), sum(incurred_raw_coll_imps) FROM cur
  UNION ALL SELECT 'comp', sum(ee_comp_imps), sum(incurred_raw_comp_imps) FROM cur
)
SELECT coverage, ee, incurred, CASE WHEN ee > 0 THEN incurred / ee ELSE 0.0 END AS pp,
       ee / sum(ee) OVER () AS weight
FROM s
