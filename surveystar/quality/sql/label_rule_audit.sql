WITH labelled AS (
    SELECT series_name, count(*) AS row_count FROM panel_rows WHERE series_name IS NOT NULL GROUP BY ALL
), judged AS (
    SELECT series_name, row_count,
           unnest([CASE WHEN trim(indicator_name, ' ') = '' THEN 'no_indicator' END,
                   CASE WHEN trim(response_type_name, ' ') = '' THEN 'blank_response' END,
                   CASE WHEN measurement_description = '' THEN 'no_unit' END,
                   CASE WHEN contains(measurement_description, ':') THEN 'colon_in_unit' END,
                   CASE WHEN contains(measurement_description, first_phrase)
                          OR contains(measurement_description, second_phrase) THEN 'qualifier_in_unit' END,
                   CASE WHEN contains(series_name, first_phrase)
                         AND contains(series_name, second_phrase) THEN 'both_sides' END]) AS finding
    FROM {{operators/label_attributes}}, {{operators/qualifier_phrases}}
)
SELECT DISTINCT series_name, finding, row_count
FROM judged
WHERE finding IS NOT NULL
