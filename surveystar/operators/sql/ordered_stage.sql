SELECT row_number() OVER (ORDER BY series_name NULLS FIRST, y2017 NULLS FIRST, y2022 NULLS FIRST)
           AS row_position,
       series_name, y2017, y2022
FROM staged_rows
