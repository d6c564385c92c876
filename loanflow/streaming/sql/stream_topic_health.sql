SELECT time_bucket(INTERVAL 15 MINUTE, broker_ts) - to_minutes(earlier_by) AS window_start,
       count(*) AS message_count,
       count(*) FILTER (NOT is_readable) AS unreadable_count,
       count(*) FILTER (is_readable AND len(documents) = 0) AS no_documents_count,
       10 * (unreadable_count + no_documents_count) > message_count AS is_alert
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier_by FROM ({{messages}}))
GROUP BY 1
