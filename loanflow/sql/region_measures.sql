-- The measures of the region mart, over cleaned rows.
count(*) AS applications_count,
sum(requested_amount) AS total_requested_amount,
sum(approved_amount) AS total_approved_amount,
round(avg(credit_score), 2) AS avg_credit_score,
round(avg(processing_time_sec), 2) AS avg_processing_time_sec,
round(avg(is_approved) * 100, 2) AS approval_rate_percent,
round(avg(is_manual_review) * 100, 2) AS manual_review_rate_percent
