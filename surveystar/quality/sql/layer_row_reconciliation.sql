WITH delivered AS {{sources/csv_rows}}, fates AS (
    SELECT file_name,
           CASE WHEN is_trimmed THEN 'trimmed' WHEN NOT has_value THEN 'empty'
                WHEN series_name IS NULL THEN 'rejected' ELSE 'loaded' END AS fate,
           coalesce(isnan(y2017), true)::INTEGER + coalesce(isnan(y2022), true)::INTEGER AS gaps
    FROM {{operators/trim_marks}}
)
SELECT file_name, count(fate) AS rows_read,
       count(*) FILTER (fate = 'trimmed') AS rows_trimmed,
       count(*) FILTER (fate = 'empty') AS rows_empty,
       count(*) FILTER (fate = 'rejected') AS rows_rejected,
       count(*) FILTER (fate = 'loaded') AS rows_loaded,
       2 * rows_loaded AS fact_rows,
       coalesce(sum(gaps) FILTER (fate = 'loaded'), 0)::BIGINT AS facts_without_value
FROM (SELECT DISTINCT file_name FROM export_lines WHERE lower(file_name) LIKE '%.csv')
LEFT JOIN fates USING (file_name)
GROUP BY file_name
