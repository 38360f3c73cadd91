SELECT row_number() OVER (ORDER BY response_type_name) AS response_type_id, response_type_name
FROM {{operators/parse_series_labels}}
WHERE series_name IS NOT NULL
GROUP BY response_type_name
