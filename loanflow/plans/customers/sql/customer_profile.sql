WITH from_feed AS (
    SELECT customer_id[6:] AS person_no, count(*) AS applications_count,
           sum(approved_amount) AS total_approved_amount,
           first(credit_score ORDER BY event_ts DESC, credit_score DESC)
               FILTER (event_ts IS NOT NULL AND credit_score BETWEEN 300 AND 850)
               AS latest_credit_score
    FROM ({{cleaned_applications}})
    WHERE regexp_full_match(customer_id, 'cust_\d+')
    GROUP BY 1
),
from_topic AS (
    SELECT customer_id[6:] AS person_no,
           count(DISTINCT application_id) AS message_applications_count
    FROM ({{messages}})
    WHERE regexp_full_match(customer_id, 'cust_\d+')
    GROUP BY 1
),
from_calls AS (
    SELECT person_no, count(*) AS calls_count,
           first(client_response ORDER BY call_ts DESC, call_id DESC)
               FILTER (call_ts IS NOT NULL AND call_status = 'answered') AS last_response
    FROM ({{typed_calls}})
    WHERE person_no IS NOT NULL
    GROUP BY 1
)
SELECT person_no, coalesce(applications_count, 0) AS applications_count, total_approved_amount,
       latest_credit_score, coalesce(message_applications_count, 0) AS message_applications_count,
       coalesce(calls_count, 0) AS calls_count, last_response
FROM from_feed FULL JOIN from_topic USING (person_no) FULL JOIN from_calls USING (person_no)
