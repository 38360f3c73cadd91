WITH labelled AS (
    SELECT series_name, time_id, CASE time_id WHEN 2017 THEN y2017 ELSE y2022 END AS value
    FROM staged_rows, (VALUES (2017), (2022)) AS years(time_id)
),
tidy AS (WITH panel_rows AS (FROM staged_rows) FROM {{operators/parse_labels_clean}})
SELECT time_id, value,
       coalesce(tidy.indicator_name, '') AS indicator_name,
       coalesce(tidy.response_type_name, '') AS response_type_name,
       coalesce(tidy.measurement_description, '') AS measurement_description,
       age_category, gender, income_level, geography, employment_status, education_level
FROM {{operators/label_attributes}}
JOIN tidy USING (series_name)
