WITH seen AS (
    SELECT unnest(['initial', 'failed', 'restored']) AS moment, indicator_name, response_type_name, year, value
    FROM {{plans/publish_denormalized_mart}}
    UNION ALL
    SELECT 'released', indicator_name, response_type_name, time_id, value FROM {{plans/facts_of_staged_rows}}
)
SELECT moment, indicator_name, response_type_name, year, count(*) AS fact_count, count(*) AS mart_count,
       max(value) FILTER (isfinite(value)) AS max_value
FROM seen
GROUP BY ALL
