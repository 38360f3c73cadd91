SELECT * EXCLUDE (cells)
FROM (SELECT *, [*COLUMNS('^y[0-9]{4}$')] AS cells FROM panel_history)
WHERE list_bool_or([NOT isnan(cell) FOR cell IN cells])
