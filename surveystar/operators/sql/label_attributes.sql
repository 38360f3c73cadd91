-- The rows of the caller's relation "labelled", with the nine attributes of their label.
SELECT *,
       regexp_extract(series_name, '^([^:()]+)(?::|[[:space:]]*\(|[[:space:]]*,)', 1) AS indicator_name,
       CASE WHEN contains(series_name, ':') THEN regexp_extract(series_name, ':[[:space:]]*([^,(]+)', 1)
            ELSE 'no response' END AS response_type_name,
       CASE WHEN contains(series_name, ', young') THEN 'young'
            WHEN contains(series_name, ', older') THEN 'older'
            ELSE 'all adults' END AS age_category,
       CASE WHEN contains(series_name, ', male') THEN 'male'
            WHEN contains(series_name, ', female') THEN 'female' END AS gender,
       CASE WHEN contains(series_name, ', income, poorest 40%') THEN 'poorest 40%'
            WHEN contains(series_name, ', income, richest 60%') THEN 'richest 60%' END AS income_level,
       CASE WHEN contains(series_name, ', rural') THEN 'rural'
            WHEN contains(series_name, ', urban') THEN 'urban' END AS geography,
       CASE WHEN contains(series_name, ', in labor force') THEN 'in labor force'
            WHEN contains(series_name, ', out of labor force') THEN 'out of labor force'
            END AS employment_status,
       CASE WHEN contains(series_name, ', primary education or less') THEN 'primary education or less'
            WHEN contains(series_name, ', secondary education or more') THEN 'secondary education or more'
            END AS education_level,
       regexp_extract(series_name, '\(([^\n\r\x{85}\x{2028}\x{2029}]*?)\)', 1) AS measurement_description
FROM labelled
