WITH activity AS (
    SELECT feed, regexp_extract(customer_id, '^cust_(\d+)$', 1) AS person_no, active_at
    FROM (
        SELECT 'applications' AS feed, customer_id, event_ts AS active_at
        FROM ({{cleaned_applications}})
        UNION ALL
        SELECT 'updates', customer_id, timezone('UTC', delivered_at) FROM application_updates
        UNION ALL
        SELECT 'messages', customer_id, broker_ts FROM ({{messages}}))
    UNION ALL
    SELECT 'calls', person_no, call_ts FROM ({{typed_calls}})
)
SELECT person_no, max(active_at) AS last_active_at,
       count(*) FILTER (feed = 'applications') AS applications_removed,
       count(*) FILTER (feed = 'updates') AS updates_removed,
       count(*) FILTER (feed = 'messages') AS messages_removed,
       count(*) FILTER (feed = 'calls') AS calls_removed
FROM activity
WHERE person_no <> ''
GROUP BY 1
HAVING last_active_at < TIMESTAMP '2026-05-08 00:00:00'
