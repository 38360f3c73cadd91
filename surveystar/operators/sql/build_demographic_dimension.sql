WITH members AS (
    SELECT DISTINCT age_category, gender, income_level, geography, employment_status, education_level
    FROM {{operators/parse_series_labels}}
    WHERE series_name IS NOT NULL
)
SELECT row_number() OVER (ORDER BY age_category, gender NULLS FIRST, income_level NULLS FIRST,
                                   geography NULLS FIRST, employment_status NULLS FIRST,
                                   education_level NULLS FIRST) AS demographic_id,
       *
FROM members
