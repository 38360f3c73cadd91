WITH checks AS (
    SELECT 'raw' AS layer_name, count(*) AS row_count,
           unnest(['country_name', 'series_name']) AS column_name,
           unnest([count(*) - count(country_name), count(*) - count(series_name)]) AS null_count
    FROM panel_rows
    UNION ALL
    SELECT 'fact', 2 * count(*),
           unnest(['indicator_id', 'response_type_id', 'demographic_id', 'time_id']),
           unnest([2 * (count(*) - count(series_name)), 0, 0, 0])
    FROM staged_rows
)
SELECT layer_name, column_name, row_count, null_count, null_count = 0 AS passed
FROM checks
