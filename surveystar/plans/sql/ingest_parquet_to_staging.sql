SELECT series_name, y2017, y2022
FROM {{operators/trim_bottom_rows}}
WHERE NOT isnan(y2017) OR NOT isnan(y2022)
