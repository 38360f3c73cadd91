SELECT revised_at::DATE AS revised_on, coalesce(region_name, 'unknown') AS region_name,
       count(*) AS revision_count,
       count(*) FILTER (change_kind = 'delete') AS delete_count,
       count(*) FILTER (published_at > revised_at + INTERVAL 24 HOUR) AS late_count
FROM (SELECT DISTINCT * FROM panel_revisions)
LEFT JOIN countries USING (country_name)
GROUP BY ALL
