-- The last revision of each series.
SELECT *
FROM {{revisions/named_revisions}}
QUALIFY row_number() OVER (PARTITION BY country_name, series_name ORDER BY revised_at DESC, revision_id DESC) = 1
