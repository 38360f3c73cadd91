WITH paused AS (
    SELECT *, revised_at > lag(revised_at) OVER in_order + INTERVAL 30 MINUTE AS follows_pause
    FROM (SELECT DISTINCT * FROM panel_revisions WHERE country_name IS NOT NULL)
    WINDOW in_order AS (PARTITION BY country_name ORDER BY revised_at)
), numbered AS (
    SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY country_name ORDER BY revised_at) AS sitting
    FROM paused
)
SELECT country_name, min(revised_at) AS started_at, max(revised_at) AS ended_at,
       count(*) AS revision_count, count(*) FILTER (change_kind = 'delete') AS delete_count
FROM numbered
GROUP BY country_name, sitting
