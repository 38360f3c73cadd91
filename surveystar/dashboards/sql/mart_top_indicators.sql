WITH medians AS (
    SELECT year, demographic_id, indicator_name,
           list(value ORDER BY value)[(count(*) + 1) // 2] AS median_value, count(*) AS value_count
    FROM wh_facts
    JOIN wh_indicators USING (indicator_id)
    JOIN wh_time USING (time_id)
    WHERE starts_with(measurement_description, '%') AND value BETWEEN 0 AND 100
    GROUP BY ALL
)
SELECT year, demographic_id,
       (row_number() OVER (PARTITION BY year, demographic_id
                           ORDER BY median_value DESC, indicator_name))::INTEGER AS place,
       indicator_name, median_value, value_count
FROM medians
QUALIFY place <= 10
