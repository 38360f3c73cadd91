SELECT series_name,
       min(series_name) OVER grain AS first_label,
       count(*) OVER grain AS label_count,
       count(DISTINCT measurement_description) OVER grain AS unit_count
FROM {{operators/parse_series_labels}}
WHERE series_name IS NOT NULL
WINDOW grain AS (PARTITION BY indicator_name, response_type_name, age_category, gender, income_level,
                              geography, employment_status, education_level)
QUALIFY label_count > 1
