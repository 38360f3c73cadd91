WITH labelled AS (
    SELECT original, regexp_replace(original, '[[:space:]\x{A0}]+', ' ', 'g') AS series_name
    FROM (SELECT DISTINCT series_name AS original FROM panel_rows WHERE series_name IS NOT NULL)
), endings AS (
    SELECT '( *(' || string_agg(first_phrase || '|' || second_phrase, '|') || '))+$' AS pattern
    FROM {{operators/qualifier_phrases}}
)
SELECT original AS series_name,
       nullif(regexp_replace(trim(indicator_name, ' '), pattern, ''), '') AS indicator_name,
       nullif(trim(response_type_name, ' '), '') AS response_type_name,
       nullif(trim(measurement_description, ' '), '') AS measurement_description
FROM {{operators/label_attributes}}, endings
