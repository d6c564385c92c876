WITH daily AS (
    SELECT region_code, event_ts::DATE AS event_date, count(*) AS n, sum(is_approved) AS approvals
    FROM ({{cleaned_applications}})
    WHERE event_ts IS NOT NULL
    GROUP BY ALL
)
SELECT today.region_code, today.event_date, today.n AS applications_count,
       (sum(d.n) FILTER (today.event_date - d.event_date < 7))::BIGINT AS applications_7d,
       (sum(d.approvals) FILTER (today.event_date - d.event_date < 7))::DOUBLE * 100
           / applications_7d AS approval_rate_7d_percent,
       100 * (today.n / sum(d.n) FILTER (today.event_date - d.event_date = 7) - 1)
           AS week_change_percent
FROM daily today
JOIN daily d
  ON d.region_code IS NOT DISTINCT FROM today.region_code
 AND today.event_date - d.event_date BETWEEN 0 AND 7
GROUP BY today.region_code, today.event_date, today.n
