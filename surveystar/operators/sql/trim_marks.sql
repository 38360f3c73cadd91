-- The rows of the caller's relation "delivered", marked with whether the trim removes them.
SELECT *,
       row_number() OVER (PARTITION BY file_name
                          ORDER BY series_name NULLS FIRST, country_name NULLS FIRST,
                                   y2017 NULLS FIRST, y2022 NULLS FIRST) AS trim_position,
       trim_position <= 5 AND count(*) OVER (PARTITION BY file_name) > 5 AS is_trimmed,
       coalesce(NOT isnan(y2017) OR NOT isnan(y2022), false) AS has_value
FROM delivered
