WITH revised AS (
    SELECT DISTINCT revision_id, country_name, series_name,
           unnest([2017, 2022]) AS year, unnest([y2017, y2022]) AS revised_value
    FROM panel_revisions
    WHERE change_kind <> 'delete' AND contains(series_name, '(%')
), published AS (
    SELECT country_name, series_name, year, max(value) AS published_value FROM {{operators/long_panel}} GROUP BY ALL
)
SELECT revision_id, year, country_name, series_name, published_value, revised_value,
       revised_value - published_value AS point_change
FROM revised
JOIN published USING (country_name, series_name, year)
WHERE isfinite(revised_value) AND abs(point_change) > 10
