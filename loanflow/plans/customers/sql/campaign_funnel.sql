WITH calls AS (
    SELECT *, call_status = 'answered' AND client_response = 'interested' AS interested
    FROM ({{typed_calls}})
    WHERE person_no IS NOT NULL AND call_ts IS NOT NULL
)
SELECT campaign_type,
       count(DISTINCT person_no) AS called_count,
       count(DISTINCT person_no) FILTER (call_status = 'answered') AS reached_count,
       count(DISTINCT person_no) FILTER (interested) AS interested_count,
       count(DISTINCT person_no) FILTER (event_ts IS NOT NULL) AS applied_count,
       count(DISTINCT person_no) FILTER (is_approved = 1) AS approved_count
FROM calls
LEFT JOIN ({{cleaned_applications}})
  ON customer_id = CASE WHEN interested THEN 'cust_' || person_no END
 AND event_ts BETWEEN call_ts AND call_ts + INTERVAL 168 HOUR
GROUP BY campaign_type
