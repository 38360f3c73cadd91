SELECT series_name, country_name, y2017, y2022,
       CASE WHEN y2017 IS NOT NULL THEN rank() OVER (series ORDER BY y2017 DESC NULLS LAST) END AS rank_2017,
       CASE WHEN y2022 IS NOT NULL THEN rank() OVER (series ORDER BY y2022 DESC NULLS LAST) END AS rank_2022,
       count(y2022) OVER series AS ranked_2022,
       rank_2017 - rank_2022 AS places_gained
FROM {{operators/largest_values}}
WINDOW series AS (PARTITION BY series_name)
