WITH differing AS (
    (FROM campaign_calls EXCEPT ALL FROM calls_export)
    UNION ALL
    (FROM calls_export EXCEPT ALL FROM campaign_calls)
)
SELECT d.call_id,
       CASE WHEN s.call_id IS NULL THEN 'delete'
            WHEN d.call_id IN (SELECT call_id FROM calls_export) THEN 'replace'
            ELSE 'insert' END AS action,
       s.* EXCLUDE (call_id)
FROM (SELECT DISTINCT call_id FROM differing) d
LEFT JOIN campaign_calls s ON s.call_id = d.call_id
