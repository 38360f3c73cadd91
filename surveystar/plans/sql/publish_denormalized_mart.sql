SELECT time_id, demographic_id, response_type_id, indicator_id, fact_id, value, measurement_description,
       indicator_name, response_type_name,
       age_category, gender, income_level, geography, employment_status, education_level, year
FROM wh_facts
LEFT JOIN wh_indicators USING (indicator_id)
LEFT JOIN wh_response_types USING (response_type_id)
LEFT JOIN wh_demographics USING (demographic_id)
LEFT JOIN wh_time USING (time_id)
