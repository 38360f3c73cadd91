WITH labelled AS (
    SELECT series_name, year, CASE year WHEN 2017 THEN y2017 ELSE y2022 END AS value
    FROM staged_rows, (VALUES (2017), (2022)) AS years(year)
)
SELECT series_name, year, value,
       (SELECT min(indicator_id) FROM wh_indicators d WHERE d.indicator_name = s.indicator_name) AS indicator_id,
       (SELECT min(response_type_id) FROM wh_response_types d
        WHERE d.response_type_name = s.response_type_name) AS response_type_id,
       (SELECT min(demographic_id) FROM wh_demographics d
        WHERE d.age_category = s.age_category
          AND d.gender IS NOT DISTINCT FROM s.gender
          AND d.income_level IS NOT DISTINCT FROM s.income_level
          AND d.geography IS NOT DISTINCT FROM s.geography
          AND d.employment_status IS NOT DISTINCT FROM s.employment_status
          AND d.education_level IS NOT DISTINCT FROM s.education_level) AS demographic_id,
       (SELECT min(time_id) FROM wh_time d WHERE d.year = s.year) AS time_id
FROM {{operators/label_attributes}} AS s
