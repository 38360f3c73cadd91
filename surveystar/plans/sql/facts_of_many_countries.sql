WITH labelled AS (
    SELECT country_name, series_name, year AS time_id, value
    FROM {{operators/unpivot_year_columns}}
    WHERE country_name IS NOT NULL AND series_name IS NOT NULL AND NOT isnan(value)
)
SELECT * EXCLUDE (series_name) FROM {{operators/label_attributes}}
