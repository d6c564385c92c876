-- The cleaned layer of a relation named raw. Columns other than the 14 fields pass through.
SELECT * REPLACE (
           try_cast(trunc(term_months) AS INTEGER) AS term_months,
           try_cast(trunc(credit_score) AS INTEGER) AS credit_score,
           try_cast(trunc(processing_time_sec) AS INTEGER) AS processing_time_sec),
       CASE WHEN regexp_full_match(event_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
             AND event_time >= '0001'
            THEN try_cast(event_time AS TIMESTAMP) END AS event_ts,
       coalesce(decision_status = 'approved', false)::INTEGER AS is_approved,
       coalesce(decision_status = 'manual_review', false)::INTEGER AS is_manual_review,
       coalesce(decision_status = 'rejected', false)::INTEGER AS is_rejected
FROM (
    SELECT * EXCLUDE (numbers) REPLACE (
               nullif(application_id, '') AS application_id,
               nullif(event_time, '') AS event_time,
               nullif(customer_id, '') AS customer_id,
               nullif(region_code, '') AS region_code,
               nullif(product_type, '') AS product_type,
               nullif(risk_level, '') AS risk_level,
               nullif(decision_status, '') AS decision_status,
               nullif(channel, '') AS channel,
               numbers[1] AS requested_amount,
               numbers[2] AS approved_amount,
               numbers[3] AS term_months,
               numbers[4] AS credit_score,
               numbers[5] AS processing_time_sec,
               CASE lower(trim(employee_review_flag, ' '))
                   WHEN 'true' THEN true WHEN 'false' THEN false END AS employee_review_flag)
    FROM (
        SELECT *,
               list_transform(
                   [requested_amount, approved_amount, term_months, credit_score,
                    processing_time_sec],
                   lambda x: CASE
                       WHEN regexp_full_match(x, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                        AND isfinite(try_cast(x AS DOUBLE))
                       THEN try_cast(x AS DOUBLE) END) AS numbers
        FROM raw))
