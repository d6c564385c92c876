['application_id', 'event_time', 'customer_id', 'region_code', 'product_type',
 'requested_amount', 'term_months', 'credit_score', 'risk_level', 'decision_status',
 'approved_amount', 'channel', 'employee_review_flag', 'processing_time_sec']
