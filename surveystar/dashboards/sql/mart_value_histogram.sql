WITH counts AS (
    SELECT measurement_description, year, bin_no::INTEGER AS bin_no,
           count(*) FILTER (CASE bin_no WHEN -1 THEN value < 0
                                        WHEN 19 THEN value BETWEEN 95 AND 100
                                        WHEN 20 THEN value > 100
                                        ELSE value >= 5 * bin_no AND value < 5 * bin_no + 5 END) AS fact_count
    FROM wh_facts
    JOIN wh_time USING (time_id), range(-1, 21) AS bins(bin_no)
    WHERE isfinite(value) AND starts_with(measurement_description, '%')
    GROUP BY ALL
)
SELECT *, sum(fact_count) OVER (histogram ORDER BY bin_no) / sum(fact_count) OVER histogram AS cumulative_share
FROM counts
WINDOW histogram AS (PARTITION BY measurement_description, year)
