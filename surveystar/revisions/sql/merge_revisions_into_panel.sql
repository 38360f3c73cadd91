WITH last_revisions AS {{revisions/last_revisions}}
SELECT country_name, series_name, y2017, y2022, revision_id
FROM last_revisions
WHERE change_kind <> 'delete'
UNION ALL
SELECT country_name, series_name, y2017, y2022, NULL
FROM panel_rows
ANTI JOIN last_revisions USING (country_name, series_name)
