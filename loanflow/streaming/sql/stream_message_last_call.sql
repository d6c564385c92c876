SELECT topic_partition, log_offset, application_id, call_id, campaign_type
FROM ({{messages}})
LEFT JOIN ({{typed_calls}})
  ON customer_id = 'cust_' || person_no
 AND call_status = 'answered'
 AND call_ts BETWEEN broker_ts - INTERVAL 24 HOUR AND broker_ts
WHERE is_readable
QUALIFY row_number() OVER (PARTITION BY log_no ORDER BY call_ts DESC, call_id DESC) = 1
