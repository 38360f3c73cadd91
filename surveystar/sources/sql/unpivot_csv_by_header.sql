WITH headers AS (
    SELECT file_name, [lower(trim(cell, ' ')) FOR cell IN cells] AS headings
    FROM {{sources/csv_lines}}
    WHERE line_no = 1
), header_cells AS (
    SELECT file_name, headings, unnest(headings) AS heading, generate_subscripts(headings, 1) AS place
    FROM headers
)
SELECT file_name,
       cells[list_position(headings, 'country name')] AS country_name,
       cells[list_position(headings, 'series name')] AS series_name,
       heading[1:4]::INTEGER AS year,
       numbers[place] AS value
FROM {{sources/csv_records}}
JOIN header_cells USING (file_name)
WHERE regexp_matches(heading, '^[0-9]{4}') AND series_name IS NOT NULL AND isfinite(value)
