SELECT date_trunc('hour', submitted_ts) AS window_start, region_code,
       count(*) AS message_count,
       count(*) FILTER (decision_status = 'approved') AS approved_count,
       sum(amount)::BIGINT AS total_amount
FROM (SELECT *, {{submitted_ts}} AS submitted_ts FROM ({{messages}}))
WHERE broker_ts BETWEEN submitted_ts AND submitted_ts + INTERVAL 2 HOUR
GROUP BY ALL
