WITH figures AS (
    SELECT country_name, series_name, year, max(value) AS value FROM {{operators/long_panel}} GROUP BY ALL
), memberships AS (
    SELECT country_name, adults, unnest(['region', 'income', 'world']) AS group_kind,
           unnest([coalesce(region_name, 'unknown'), coalesce(income_group, 'unknown'), 'world']) AS group_name
    FROM countries
    WHERE adults > 0
)
SELECT group_kind, group_name, series_name, year, count(*) AS country_count,
       sum(adults)::BIGINT AS adults_covered, sum(value * adults) / sum(adults) AS weighted_mean
FROM figures
JOIN memberships USING (country_name)
GROUP BY ALL
