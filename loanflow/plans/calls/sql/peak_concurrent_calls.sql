WITH used AS (
    SELECT region_code, call_ts, epoch(call_ts) AS starts, epoch(call_ts) + duration_sec AS ends
    FROM ({{typed_calls}})
    WHERE call_ts IS NOT NULL AND duration_sec > 0
),
moments AS (SELECT region_code, call_ts, starts, count(*) AS started FROM used GROUP BY ALL),
load AS (
    SELECT m.region_code, m.call_ts, m.started, count(*) AS active
    FROM moments m
    JOIN used c
      ON c.region_code IS NOT DISTINCT FROM m.region_code
     AND c.starts <= m.starts AND m.starts < c.ends
    GROUP BY ALL
)
SELECT region_code, call_ts::DATE AS call_date, sum(started)::BIGINT AS calls_started,
       max(active) AS peak_calls, first(call_ts ORDER BY active DESC, call_ts) AS peak_at
FROM load
GROUP BY ALL
