-- Every line of the CSV files, with its cells. Empty cells are null.
SELECT file_name, line_no, line_text,
       line_no <> 1 AND NOT regexp_full_match(line_text, '[[:space:]]*') AS is_record,
       [nullif(CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END, '')
        FOR cell IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS cells
FROM export_lines
WHERE lower(file_name) LIKE '%.csv'
