SELECT *, coalesce(call_id IN (SELECT call_id FROM campaign_calls), false) AS already_stored
FROM (SELECT nullif(call_id, '') AS call_id, count(*) AS line_count,
             min(import_seq) AS first_import_seq, max(import_seq) AS last_import_seq
      FROM call_imports
      GROUP BY 1)
WHERE call_id IS NULL OR line_count > 1 OR call_id IN (SELECT call_id FROM campaign_calls)
