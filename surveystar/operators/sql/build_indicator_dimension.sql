SELECT row_number() OVER (ORDER BY indicator_name) AS indicator_id, indicator_name
FROM {{operators/parse_series_labels}}
WHERE series_name IS NOT NULL
GROUP BY indicator_name
