-- The first fault of a parsed message, or null.
CASE WHEN coalesce(octet_length(value), 0) = 0 THEN 'empty_value'
     WHEN NOT is_readable THEN 'unreadable'
     WHEN len(documents) = 0 THEN 'no_documents'
     WHEN amount IS NULL AND json_type(body, '$.loan.amount') <> 'NULL'
       OR term_months IS NULL AND json_type(body, '$.loan.term_months') <> 'NULL'
       OR score IS NULL AND json_type(body, '$.scoring.score') <> 'NULL' THEN 'bad_number'
     WHEN application_id IS NULL THEN 'no_application_id' END
