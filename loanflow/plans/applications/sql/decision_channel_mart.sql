SELECT channel, decision_status,
       count(*) AS applications_count,
       round(avg(requested_amount), 2) AS avg_requested_amount,
       round(avg(approved_amount), 2) AS avg_approved_amount,
       round(avg(processing_time_sec), 2) AS avg_processing_time_sec
FROM ({{cleaned_applications}})
GROUP BY channel, decision_status
