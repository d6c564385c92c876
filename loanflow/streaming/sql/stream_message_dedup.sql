WITH readable AS (FROM ({{messages}}) WHERE is_readable)
SELECT topic_partition, log_offset, broker_ts, application_id, decision_status
FROM readable m
WHERE NOT EXISTS (
    SELECT 1 FROM readable earlier
    WHERE earlier.value = m.value
      AND earlier.log_no < m.log_no
      AND earlier.broker_ts >= m.broker_ts - INTERVAL 10 MINUTE)
