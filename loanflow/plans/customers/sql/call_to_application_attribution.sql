WITH answered AS (
    SELECT 'cust_' || person_no AS customer_id, call_ts, call_id, campaign_type
    FROM ({{typed_calls}})
    WHERE call_status = 'answered' AND call_ts IS NOT NULL AND person_no IS NOT NULL
    QUALIFY call_id = max(call_id) OVER (PARTITION BY person_no, call_ts)
),
latest AS (
    SELECT a.application_id, a.customer_id, a.event_ts, c.call_id, c.campaign_type,
           date_diff('second', c.call_ts, a.event_ts) AS waited
    FROM ({{cleaned_applications}}) a
    ASOF LEFT JOIN answered c ON a.customer_id = c.customer_id AND a.event_ts >= c.call_ts
)
SELECT application_id, customer_id, event_ts,
       CASE WHEN waited <= 604800 THEN call_id END AS call_id,
       CASE WHEN waited <= 604800 THEN campaign_type END AS campaign_type,
       CASE WHEN waited <= 604800 THEN waited END AS seconds_after_call
FROM latest
