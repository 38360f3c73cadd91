SELECT series_name, attribute_name, rule_id, attribute_value
FROM (SELECT DISTINCT series_name FROM panel_rows)
JOIN label_rules ON contains(series_name, needle)
QUALIFY row_number() OVER (PARTITION BY series_name, attribute_name ORDER BY priority, rule_id) = 1
