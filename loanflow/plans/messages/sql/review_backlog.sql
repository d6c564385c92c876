WITH reviews AS (
    SELECT region_code, date_trunc('hour', opened_at) AS opened,
           date_trunc('hour', decided_at) AS decided
    FROM ({{first_reviews}})),
hours AS (SELECT DISTINCT region_code, unnest([opened, decided]) AS hour_start FROM reviews)
SELECT h.region_code, hour_start,
       count(*) FILTER (opened = hour_start) AS opened_count,
       count(*) FILTER (decided = hour_start) AS decided_count,
       count(*) FILTER (decided IS NULL OR decided > hour_start) AS open_count
FROM hours h
JOIN reviews r ON r.region_code IS NOT DISTINCT FROM h.region_code AND opened <= hour_start
GROUP BY ALL
