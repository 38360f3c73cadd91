WITH names AS (
    SELECT unnest(['time', 'indicators', 'response_type', 'demographics']) AS dimension_name
), used AS (
    SELECT unnest(['time', 'indicators', 'response_type', 'demographics']) AS name,
           unnest([time_id, indicator_id, response_type_id, demographic_id]) AS id
    FROM wh_facts
), members AS (
    SELECT 'time' AS name, time_id AS id FROM wh_time
    UNION ALL SELECT 'indicators', indicator_id FROM wh_indicators
    UNION ALL SELECT 'response_type', response_type_id FROM wh_response_types
    UNION ALL SELECT 'demographics', demographic_id FROM wh_demographics
), orphans AS (
    SELECT * FROM used ANTI JOIN members USING (name, id)
)
SELECT dimension_name,
       (SELECT count(*) FROM wh_facts) AS fact_count,
       (SELECT count(*) FROM members WHERE name = dimension_name) AS member_count,
       (SELECT count(*) FROM orphans WHERE name = dimension_name) AS orphan_facts,
       (SELECT count(DISTINCT id) FROM orphans WHERE name = dimension_name) AS orphan_ids,
       (SELECT count(*) FROM members ANTI JOIN used USING (name, id) WHERE name = dimension_name) AS unused_members
FROM names
