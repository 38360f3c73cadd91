-- The eight labels with a usable value for the most countries.
SELECT series_name
FROM {{analysis/usable_values}}
GROUP BY series_name
ORDER BY count(*) DESC, series_name
LIMIT 8
