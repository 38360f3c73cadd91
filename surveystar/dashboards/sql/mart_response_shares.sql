WITH means AS (
    SELECT indicator_id, demographic_id, year, trim(response_type_name, ' ') AS response, avg(value) AS mean_value
    FROM wh_facts
    JOIN wh_response_types USING (response_type_id)
    JOIN wh_time USING (time_id)
    WHERE value BETWEEN 0 AND 100 AND response NOT IN ('', 'no response')
    GROUP BY ALL
)
SELECT *, mean_value / nullif(sum(mean_value) OVER (PARTITION BY indicator_id, demographic_id, year), 0) AS share
FROM means
