WITH labelled AS (SELECT DISTINCT series_name FROM panel_rows)
SELECT * FROM {{operators/label_attributes}}
