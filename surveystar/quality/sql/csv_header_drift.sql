WITH lines AS (
    SELECT *, [coalesce(lower(trim(cell, ' ')), '') FOR cell IN list_resize(cells, 4)] AS headings,
           count(*) FILTER (is_record) OVER (PARTITION BY file_name) AS rows_affected
    FROM {{sources/csv_lines}}
)
SELECT file_name, line_text AS header_text, len(cells)::INTEGER AS cell_count,
       CASE WHEN headings[1] <> 'country name' THEN 1
            WHEN headings[2] <> 'series name' THEN 2
            WHEN headings[3] NOT LIKE '2017%' THEN 3
            WHEN headings[4] NOT LIKE '2022%' THEN 4
            WHEN len(cells) > 4 THEN 5 END AS first_mismatch,
       rows_affected
FROM lines
WHERE line_no = 1 AND first_mismatch IS NOT NULL
