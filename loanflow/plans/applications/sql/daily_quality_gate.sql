SELECT *,
       bad_rows::DOUBLE * 100 / row_count AS bad_percent,
       event_date IS NOT NULL AND 20 * bad_rows <= row_count AS passed
FROM (
    SELECT event_ts::DATE AS event_date, channel,
           count(*) AS row_count,
           count(*) FILTER (application_id IS NULL OR customer_id IS NULL
                            OR requested_amount < 0 OR approved_amount < 0
                            OR credit_score NOT BETWEEN 300 AND 850) AS bad_rows
    FROM ({{cleaned_applications}})
    GROUP BY ALL)
