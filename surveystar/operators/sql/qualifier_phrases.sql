-- The two phrases of each demographic attribute.
SELECT *
FROM (VALUES ('age_category', ', young', ', older'),
             ('gender', ', male', ', female'),
             ('income_level', ', income, poorest 40%', ', income, richest 60%'),
             ('geography', ', rural', ', urban'),
             ('employment_status', ', in labor force', ', out of labor force'),
             ('education_level', ', primary education or less', ', secondary education or more')
     ) AS phrases(attribute_name, first_phrase, second_phrase)
