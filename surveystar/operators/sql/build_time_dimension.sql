SELECT DISTINCT year AS time_id, year
FROM {{operators/unpivot_year_columns}}
WHERE NOT isnan(value)
