WITH messages AS ({{messages}}),
waits AS (
    SELECT region_code, decided_at IS NOT NULL AS is_decided,
           (epoch_us(coalesce(decided_at, (SELECT max(broker_ts) FROM messages)))
            - epoch_us(opened_at)) // 3600000000 AS waited_hours
    FROM ({{first_reviews}})
),
hours AS (
    SELECT region_code, waited_hours,
           (SELECT count(*) FROM waits w
            WHERE w.region_code IS NOT DISTINCT FROM h.region_code
              AND w.waited_hours >= h.waited_hours) AS waiting_count,
           decided_count
    FROM (SELECT region_code, waited_hours, count(*) AS decided_count
          FROM waits WHERE is_decided GROUP BY ALL) h
)
SELECT *,
       100 * (1 - product(1 - decided_count / waiting_count)
                  OVER (PARTITION BY region_code ORDER BY waited_hours)) AS decided_percent
FROM hours
