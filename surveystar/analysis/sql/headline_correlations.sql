WITH usable AS {{analysis/usable_values}}
SELECT headline.series_name AS headline_label, other.series_name, count(*) AS country_count,
       CASE WHEN count(DISTINCT headline.value) = 1 OR count(DISTINCT other.value) = 1 THEN NULL
            WHEN abs(corr(headline.value, other.value)) < 1e-9 THEN 0
            ELSE corr(headline.value, other.value) END AS correlation
FROM usable AS headline
JOIN usable AS other ON other.country_name = headline.country_name AND other.series_name <> headline.series_name
WHERE headline.series_name IN {{analysis/headline_labels}}
GROUP BY headline.series_name, other.series_name
HAVING count(*) >= 10
