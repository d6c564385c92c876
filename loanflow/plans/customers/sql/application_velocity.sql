SELECT application_id, customer_id, event_ts,
       count(*) OVER (own RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 SECOND PRECEDING)
           AS applications_24h,
       count(*) FILTER (is_rejected = 1)
           OVER (own RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND INTERVAL 1 SECOND PRECEDING)
           AS rejections_7d,
       date_diff('second',
                 max(event_ts)
                     OVER (own RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING),
                 event_ts) AS seconds_since_previous
FROM ({{cleaned_applications}})
WHERE customer_id IS NOT NULL AND event_ts IS NOT NULL
WINDOW own AS (PARTITION BY customer_id ORDER BY event_ts)
