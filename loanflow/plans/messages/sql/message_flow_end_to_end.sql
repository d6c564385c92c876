SELECT printf('loan_%08d', loan_no) AS application_id,
       customer_id, region_code, amount, term_months, score, risk_level,
       entry.type AS document_type, entry.status AS document_status, decision_status,
       strftime(TIMESTAMP '2026-05-01' + to_seconds(submit_offset_sec), '%Y-%m-%dT%H:%M:%SZ')
           AS submitted_at
FROM (SELECT *, unnest(documents) AS entry FROM message_outbox)
