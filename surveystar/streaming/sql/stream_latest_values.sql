SELECT country_name, series_name, revision_id, revised_at, y2017, y2022
FROM {{revisions/last_revisions}}
WHERE change_kind <> 'delete'
