SELECT 'panel_rows' AS source_name, series_name, country_name, NULL::DOUBLE AS y2012, y2017, y2022
FROM panel_rows
UNION ALL
SELECT 'panel_history', series_name, country_name, y2012, y2017, y2022
FROM panel_history
