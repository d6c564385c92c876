WITH cells AS (
    SELECT 'loan_applications' AS table_name,
           unnest(['region_code', 'product_type', 'risk_level', 'decision_status', 'channel'])
               AS field_name,
           unnest([region_code, product_type, risk_level, decision_status, channel]) AS code
    FROM ({{application_texts}})
    UNION ALL
    SELECT 'campaign_calls',
           unnest(['region_code', 'campaign_type', 'call_status', 'client_response']),
           unnest([region_code, campaign_type, call_status, client_response])
    FROM campaign_calls
),
census AS (SELECT table_name, field_name, code, count(*) AS row_count FROM cells GROUP BY ALL)
SELECT c.table_name, c.field_name, c.code, c.row_count,
       coalesce(bool_or(a.code = c.code), false) AS is_allowed,
       CASE WHEN NOT bool_or(a.code = c.code) THEN min(a.code) END AS suggested_code
FROM census c
LEFT JOIN allowed_codes a
  ON a.field_name = c.field_name
 AND translate(trim(a.code, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
   = translate(trim(c.code, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
GROUP BY c.table_name, c.field_name, c.code, c.row_count
