SELECT application_id, customer_id, amount, score, decision_status,
       len(documents)::INTEGER AS document_count, broker_ts AS updated_at,
       min(broker_ts) OVER own AS first_seen_at, count(*) OVER own AS message_count
FROM ({{messages}})
WHERE application_id IS NOT NULL
WINDOW own AS (PARTITION BY application_id)
QUALIFY log_no = max(log_no) OVER own
