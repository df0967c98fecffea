-- Exposure, loss, claims and pure premium per vehicle type and claim-counted coverage (DuckDB dialect).
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY vin_date ORDER BY loaded_at DESC) AS rn FROM policy_vehicles
  ) WHERE rn = 1
),
s AS (
  SELECT vehicle_type, 'bi' AS coverage, sum(ee_bi_imps) AS ee, sum(incurred_raw_bi_imps) AS incurred,
         CAST(sum(claim_count_bi) AS BIGINT) AS claims FROM cur GROUP BY vehicle_type
  UNION ALL SELECT vehicle_type, 'pd', sum(ee_pd_imps), sum(incurred_raw_pd_imps), CAST(sum(claim_count_pd) AS BIGINT)
  FROM cur GROUP BY vehicle_type
  UNION ALL SELECT vehicle_type, 'coll', sum(ee_coll_imp_imps), sum(incurred_raw_coll_imps), CAST(sum(claim_count_coll) AS BIGINT)
  FROM cur GROUP BY vehicle_type
)
SELECT vehicle_type, coverage, ee, incurred, claims, CASE WHEN ee = 0 THEN NULL ELSE incurred / ee END AS pp FROM s
