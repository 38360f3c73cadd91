-- The facts of the caller's relation "staged" with their attributes, but without the ids that a load is free to choose.
SELECT * EXCLUDE (fact_id, indicator_id, response_type_id, demographic_id)
FROM {{plans/mart_with_stable_ids}}
