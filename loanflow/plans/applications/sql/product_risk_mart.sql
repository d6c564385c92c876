SELECT product_type, risk_level,
       count(*) AS applications_count,
       sum(requested_amount) AS total_requested_amount,
       sum(approved_amount) AS total_approved_amount,
       round(avg(credit_score), 2) AS avg_credit_score,
       round(avg(is_approved) * 100, 2) AS approval_rate_percent,
       round(avg(is_rejected) * 100, 2) AS rejection_rate_percent
FROM ({{cleaned_applications}})
GROUP BY product_type, risk_level
