WITH tidy_indicators AS (
    SELECT indicator_id, regexp_replace(
        trim(indicator_name, ' '),
        '( *, (young|older|male|female|income, poorest 40%|income, richest 60%|rural|urban|in labor force'
            || '|out of labor force|primary education or less|secondary education or more))+$',
        '') AS indicator_name
    FROM wh_indicators
),
tidy_responses AS (SELECT response_type_id, trim(response_type_name, ' ') AS response_type_name FROM wh_response_types),
indicators AS (SELECT *, min(indicator_id) OVER (PARTITION BY indicator_name) AS survivor FROM tidy_indicators),
responses AS (SELECT *, min(response_type_id) OVER (PARTITION BY response_type_name) AS survivor FROM tidy_responses),
years AS (SELECT *, min(time_id) OVER (PARTITION BY year) AS survivor FROM wh_time),
demographics AS (
    SELECT *, min(demographic_id) OVER (
        PARTITION BY age_category, gender, income_level, geography, employment_status, education_level) AS survivor
    FROM wh_demographics
)
SELECT years.survivor AS time_id, demographics.survivor AS demographic_id, responses.survivor AS response_type_id,
       indicators.survivor AS indicator_id, fact_id, value, measurement_description, indicator_name, response_type_name,
       age_category, gender, income_level, geography, employment_status, education_level, year
FROM wh_facts
JOIN indicators USING (indicator_id)
JOIN responses USING (response_type_id)
JOIN demographics USING (demographic_id)
JOIN years USING (time_id)
