SELECT cut_off::DATE AS known_on, country_name, series_name, revision_id, y2017, y2022
FROM {{revisions/named_revisions}}
JOIN generate_series(TIMESTAMP '2023-04-01', TIMESTAMP '2025-01-01', INTERVAL 3 MONTH) AS quarters(cut_off)
  ON published_at < cut_off
QUALIFY row_number() OVER (PARTITION BY cut_off, country_name, series_name
                           ORDER BY revised_at DESC, revision_id DESC) = 1
    AND change_kind <> 'delete'
