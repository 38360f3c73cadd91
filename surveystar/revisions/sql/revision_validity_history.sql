SELECT revision_id, country_name, series_name, y2017, y2022, revised_at AS valid_from,
       lead(revised_at) OVER (PARTITION BY country_name, series_name ORDER BY revised_at, revision_id) AS valid_to,
       valid_to IS NULL AS is_current
FROM {{revisions/named_revisions}}
QUALIFY change_kind <> 'delete' AND valid_to IS DISTINCT FROM valid_from
