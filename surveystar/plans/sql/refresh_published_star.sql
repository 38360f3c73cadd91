WITH facts AS {{plans/build_facts_stable_ids}}
SELECT 'time' AS table_name, (SELECT count(*) FROM wh_time) AS rows_before, count(DISTINCT time_id) AS rows_after
FROM facts
UNION ALL SELECT 'indicators', (SELECT count(*) FROM wh_indicators), count(DISTINCT indicator_id) FROM facts
UNION ALL SELECT 'response_type', (SELECT count(*) FROM wh_response_types), count(DISTINCT response_type_id) FROM facts
UNION ALL SELECT 'demographics', (SELECT count(*) FROM wh_demographics), count(DISTINCT demographic_id) FROM facts
UNION ALL SELECT 'fact', (SELECT count(*) FROM wh_facts), count(*) FROM facts
UNION ALL SELECT 'mart', (SELECT count(*) FROM wh_facts), count(*) FROM facts
