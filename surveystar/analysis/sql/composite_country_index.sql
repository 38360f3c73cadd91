WITH figures AS (
    SELECT country_name, series_name, year, max(value) AS value
    FROM {{operators/long_panel}}
    WHERE value BETWEEN 0 AND 100 AND series_name IN {{analysis/headline_labels}}
    GROUP BY ALL
), ranged AS (
    SELECT *, min(value) OVER series AS low, max(value) OVER series AS high
    FROM figures
    WINDOW series AS (PARTITION BY series_name)
)
SELECT country_name, year, count(*)::INTEGER AS labels_used,
       100 * avg(CASE WHEN low = high THEN 0.5 ELSE (value - low) / (high - low) END) AS score
FROM ranged
GROUP BY ALL
