-- Each revision that names a country and a label, once.
SELECT DISTINCT *
FROM panel_revisions
WHERE country_name IS NOT NULL AND series_name IS NOT NULL
