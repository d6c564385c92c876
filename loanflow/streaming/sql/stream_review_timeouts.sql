WITH messages AS ({{messages}}),
reviews AS (
    SELECT *, broker_ts + INTERVAL 48 HOUR AS deadline_at
    FROM messages
    WHERE application_id IS NOT NULL AND decision_status = 'manual_review'
    QUALIFY log_no = min(log_no) OVER (PARTITION BY application_id)
)
SELECT application_id, region_code, broker_ts AS review_started_at, deadline_at
FROM reviews r
WHERE deadline_at < (SELECT max(broker_ts) FROM messages)
  AND NOT EXISTS (
      SELECT 1 FROM messages d
      WHERE d.application_id = r.application_id
        AND d.decision_status IN ('approved', 'rejected')
        AND d.log_no > r.log_no
        AND d.broker_ts <= r.deadline_at)
