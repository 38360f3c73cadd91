SELECT indicator_id, response_type_id, demographic_id,
       avg(value) FILTER (year = 2007 AND isfinite(value)) AS y2007,
       avg(value) FILTER (year = 2012 AND isfinite(value)) AS y2012,
       avg(value) FILTER (year = 2017 AND isfinite(value)) AS y2017,
       avg(value) FILTER (year = 2022 AND isfinite(value)) AS y2022,
       CASE WHEN y2017 >= 1e-9 THEN y2022 / y2017 END AS growth_factor
FROM wh_facts
LEFT JOIN wh_time USING (time_id)
GROUP BY indicator_id, response_type_id, demographic_id
