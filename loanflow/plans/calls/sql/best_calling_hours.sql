WITH hours AS (
    SELECT campaign_type, hour(call_ts)::INTEGER AS call_hour, count(*) AS n,
           count(*) FILTER (call_status = 'answered') AS answered,
           answered / n AS p, 1.96::DOUBLE AS z
    FROM ({{typed_calls}})
    WHERE call_ts IS NOT NULL
    GROUP BY campaign_type, call_hour
)
SELECT campaign_type, call_hour, n AS calls_count, answered AS answered_count,
       100 * p AS answer_rate_percent,
       round(100 * (p + z * z / (2 * n) - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)))
             / (1 + z * z / n), 2) AS assured_rate_percent,
       rank() OVER (PARTITION BY campaign_type ORDER BY assured_rate_percent DESC)::INTEGER
           AS hour_rank
FROM hours
