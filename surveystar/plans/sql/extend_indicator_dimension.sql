WITH labelled AS (
    SELECT series_name FROM staged_rows WHERE series_name IS NOT NULL
), unseen AS (
    SELECT indicator_name FROM {{operators/label_attributes}}
    EXCEPT
    SELECT indicator_name FROM wh_indicators
)
SELECT indicator_id, indicator_name, false AS is_new
FROM wh_indicators
UNION ALL
SELECT (SELECT coalesce(max(indicator_id), 0) FROM wh_indicators) + row_number() OVER (ORDER BY indicator_name),
       indicator_name, true
FROM unseen
