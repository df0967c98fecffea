-- Vehicles held by two or more policies over all master rows (DuckDB dialect).
SELECT vin, count(DISTINCT policyid) AS n_policies, min(policyid) AS min_policy, max(policyid) AS max_policy
FROM policy_vehicles
WHERE policyid IS NOT NULL
GROUP BY vin
HAVING count(DISTINCT policyid) >= 2
