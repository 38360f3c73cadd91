WITH labelled AS (
    SELECT DISTINCT revision_id, series_name, time_id, CASE time_id WHEN 2017 THEN y2017 ELSE y2022 END AS value
    FROM panel_revisions, (VALUES (2017), (2022)) AS years(time_id)
    WHERE series_name IS NOT NULL AND change_kind <> 'delete'
)
SELECT * EXCLUDE (series_name) FROM {{operators/label_attributes}}
