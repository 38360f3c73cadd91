WITH pieces AS (
    SELECT DISTINCT series_name, row_count,
           trim(unnest(string_split(split_part(series_name, '(', 1), ',')[2:]), ' ') AS qualifier
    FROM (SELECT series_name, count(*) AS row_count FROM panel_rows WHERE series_name IS NOT NULL GROUP BY ALL)
)
SELECT qualifier, count(*) AS label_count, sum(row_count)::BIGINT AS row_count, min(series_name) AS first_label
FROM pieces
WHERE qualifier NOT IN ('', 'young', 'older', 'male', 'female', 'income', 'poorest 40%', 'richest 60%',
                        'rural', 'urban', 'in labor force', 'out of labor force',
                        'primary education or less', 'secondary education or more')
GROUP BY qualifier
