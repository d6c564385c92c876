-- One row per document, with its place in the log.
SELECT topic_partition, log_offset, document_no::INTEGER AS document_no,
       application_id, customer_id, region_code, amount, term_months, score, risk_level,
       entry ->> '$.type' AS document_type, entry ->> '$.status' AS document_status,
       decision_status, submitted_at
FROM (SELECT *, unnest(documents) AS entry, generate_subscripts(documents, 1) AS document_no
      FROM ({{messages}}))
