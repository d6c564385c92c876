WITH applications AS (
    SELECT DISTINCT application_id, customer_id, product_type, requested_amount, term_months,
           event_ts
    FROM ({{cleaned_applications}})
)
SELECT *,
       lag(application_id) OVER same_loan AS previous_application_id,
       date_diff('second', lag(event_ts) OVER same_loan, event_ts) AS seconds_apart
FROM applications
WHERE COLUMNS(*) IS NOT NULL
WINDOW same_loan AS (PARTITION BY customer_id, product_type, requested_amount, term_months
                     ORDER BY event_ts, application_id)
QUALIFY previous_application_id <> application_id AND seconds_apart <= 600
