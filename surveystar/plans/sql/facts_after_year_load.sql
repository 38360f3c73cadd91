-- The published facts of other years than 2022, and the staged rows' facts of 2022, without their ids.
WITH staged AS (FROM staged_rows)
SELECT * EXCLUDE (fact_id, indicator_id, response_type_id, demographic_id, time_id), false AS is_new
FROM {{plans/publish_denormalized_mart}}
WHERE year IS DISTINCT FROM 2022
UNION ALL BY NAME
SELECT * EXCLUDE (time_id), true AS is_new
FROM {{plans/described_facts}}
WHERE year = 2022
