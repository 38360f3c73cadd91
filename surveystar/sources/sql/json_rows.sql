-- The panel rows of the JSON files, bound by key. A broken line is a row of nulls.
SELECT file_name, line_no, 'json' AS file_format,
       record ->> '$."Country Name"' AS country_name,
       record ->> '$."Series Name"' AS series_name,
       CASE WHEN json_type(record, '$."2017"') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN (record ->> '$."2017"')::DOUBLE END AS y2017,
       CASE WHEN json_type(record, '$."2022"') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN (record ->> '$."2022"')::DOUBLE END AS y2022
FROM (SELECT *, CASE WHEN json_valid(line_text) THEN line_text END AS record FROM export_lines)
WHERE lower(file_name) LIKE '%.json' AND NOT regexp_full_match(line_text, '[[:space:]]*')
