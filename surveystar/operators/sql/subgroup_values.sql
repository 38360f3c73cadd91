-- The largest value on each side of every demographic split, for the caller's relation "reports".
WITH sided AS (
    SELECT *,
           contains(series_name, first_phrase) AS is_first,
           CASE WHEN is_first THEN first_phrase ELSE second_phrase END AS phrase,
           instr(series_name, phrase) AS place
    FROM reports, {{operators/qualifier_phrases}}
)
SELECT country_name,
       left(series_name, place - 1) || substr(series_name, place + length(phrase)) AS base_label,
       attribute_name, year,
       max(value) FILTER (is_first) AS first_side,
       max(value) FILTER (NOT is_first) AS second_side
FROM sided
WHERE place > 0
GROUP BY ALL
