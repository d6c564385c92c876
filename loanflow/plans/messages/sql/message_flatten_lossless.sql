SELECT topic_partition, log_offset, coalesce(flat.document_no, 0) AS document_no, m.is_readable,
       m.application_id, m.customer_id, m.region_code, m.amount, m.term_months, m.score,
       m.risk_level, flat.document_type, flat.document_status, m.decision_status, m.submitted_at
FROM ({{messages}}) m LEFT JOIN ({{flat_messages}}) flat USING (topic_partition, log_offset)
