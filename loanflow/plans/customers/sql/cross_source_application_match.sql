WITH submissions AS (
    SELECT *, {{submitted_ts}} AS submitted_ts
    FROM ({{messages}})
    WHERE application_id IS NOT NULL
    QUALIFY log_no = min(log_no) OVER (PARTITION BY application_id)
)
SELECT m.application_id AS message_application_id, a.application_id AS csv_application_id,
       date_diff('second', m.submitted_ts, a.event_ts) AS seconds_apart
FROM submissions m
LEFT JOIN ({{cleaned_applications}}) a
  ON a.application_id IS NOT NULL
 AND a.customer_id = m.customer_id
 AND a.requested_amount = m.amount
 AND a.term_months = m.term_months
 AND abs(date_diff('second', m.submitted_ts, a.event_ts)) <= 300
QUALIFY row_number() OVER (
    PARTITION BY m.application_id ORDER BY abs(seconds_apart), a.event_ts, a.application_id) = 1
