SELECT file_name, line_no,
       CASE WHEN len(cells) <> 4 THEN 'cell_count'
            WHEN cells[2] IS NULL THEN 'no_label'
            WHEN cells[1] IS NULL THEN 'no_country'
            WHEN (cells[3] <> '..' AND numbers[3] IS NULL) OR (cells[4] <> '..' AND numbers[4] IS NULL)
            THEN 'bad_number' END AS reason,
       line_text
FROM {{sources/csv_records}}
WHERE reason IS NOT NULL
