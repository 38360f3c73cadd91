-- The data lines of the CSV files, with each cell also as a number or null.
SELECT *,
       [CASE WHEN regexp_full_match(cell, ' *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN) *')
             THEN try_cast(trim(cell, ' ') AS DOUBLE) END
        FOR cell IN cells] AS numbers
FROM {{sources/csv_lines}}
WHERE is_record
