WITH raw AS (SELECT *, texts AS sent FROM ({{application_texts}}) texts),
cleaned AS ({{clean_raw}})
SELECT application_id, customer_id, rule_name, raw_value
FROM cleaned, LATERAL (VALUES
    ('null_application_id', NULL, application_id IS NULL),
    ('null_customer_id', NULL, customer_id IS NULL),
    ('negative_requested_amount', sent.requested_amount, requested_amount < 0),
    ('negative_approved_amount', sent.approved_amount, approved_amount < 0),
    ('invalid_credit_score', sent.credit_score, credit_score NOT BETWEEN 300 AND 850),
    ('unreadable_event_time', sent.event_time, event_ts IS NULL),
    ('unreadable_requested_amount', sent.requested_amount, requested_amount IS NULL),
    ('unreadable_term_months', sent.term_months, term_months IS NULL),
    ('unreadable_credit_score', sent.credit_score, credit_score IS NULL),
    ('unreadable_approved_amount', sent.approved_amount, approved_amount IS NULL),
    ('unreadable_employee_review_flag', sent.employee_review_flag, employee_review_flag IS NULL),
    ('unreadable_processing_time_sec', sent.processing_time_sec, processing_time_sec IS NULL)
) rules (rule_name, raw_value, broken)
WHERE broken AND (raw_value IS NOT NULL OR rule_name LIKE 'null%')
