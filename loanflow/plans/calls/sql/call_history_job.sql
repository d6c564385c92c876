WITH superseded AS (FROM campaign_calls EXCEPT FROM campaign_calls_later),
arrived AS (FROM campaign_calls_later EXCEPT FROM campaign_calls)
SELECT *, DATE '2026-05-29' AS valid_from, NULL::DATE AS valid_to,
       'inserted' AS opened_by, NULL AS closed_by
FROM (FROM campaign_calls INTERSECT FROM campaign_calls_later)
UNION ALL
SELECT *, DATE '2026-05-29', DATE '2026-05-30',
       'inserted', if(call_id IN (SELECT call_id FROM arrived), 'updated', 'deleted')
FROM superseded
UNION ALL
SELECT *, DATE '2026-05-30', NULL,
       if(call_id IN (SELECT call_id FROM superseded), 'updated', 'inserted'), NULL
FROM arrived
