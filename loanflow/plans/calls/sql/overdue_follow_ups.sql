WITH used AS (FROM ({{typed_calls}}) WHERE call_ts IS NOT NULL AND person_no IS NOT NULL),
followed AS (
    SELECT c.call_id, c.client_id, c.call_ts, n.call_id AS next_call_id,
           date_diff('second', c.call_ts, n.call_ts) AS wait_sec
    FROM used c LEFT JOIN used n ON n.client_id = c.client_id AND n.call_ts > c.call_ts
    WHERE lower(trim(c.follow_up_required, ' ')) = 'true'
    QUALIFY row_number() OVER (PARTITION BY c.call_id ORDER BY n.call_ts, n.call_id) = 1
)
SELECT call_id, client_id, next_call_id, wait_sec,
       CASE WHEN wait_sec <= 259200 THEN 'on_time'
            WHEN wait_sec > 259200 THEN 'late'
            WHEN (SELECT max(call_ts) FROM used) > call_ts + INTERVAL 72 HOUR THEN 'overdue'
            ELSE 'open' END AS follow_up_state
FROM followed
