SELECT country_name, series_name, year_column[2:]::INTEGER AS year, value
FROM panel_history
UNPIVOT INCLUDE NULLS (value FOR year_column IN (COLUMNS('^y[0-9]{4}$')))
