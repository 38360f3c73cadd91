WITH staged AS (SELECT * FROM staged_rows)
SELECT fact_id, indicator_id, response_type_id, demographic_id, time_id, value, measurement_description
FROM {{plans/mart_with_stable_ids}}
