-- The keys and measures of the message mart.
region_code, risk_level, decision_status,
count(*) AS applications_count,
round(avg(amount), 2) AS avg_amount,
sum(amount)::BIGINT AS total_amount,
round(avg(score), 2) AS avg_score,
round(avg(term_months), 2) AS avg_term_months
