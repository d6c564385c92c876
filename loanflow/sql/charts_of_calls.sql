-- The five dashboard charts of a relation named calls.
SELECT 'total' AS chart, NULL::VARCHAR AS dimension_1, NULL::VARCHAR AS dimension_2,
       count(call_id) AS calls_count, NULL::DOUBLE AS avg_duration_sec
FROM calls
UNION ALL
SELECT 'by_region', region_code, NULL, count(call_id), NULL FROM calls GROUP BY region_code
UNION ALL
SELECT 'by_status', call_status, NULL, count(call_id), NULL FROM calls GROUP BY call_status
UNION ALL
SELECT 'response_by_campaign', campaign_type, client_response, count(call_id), NULL
FROM calls GROUP BY campaign_type, client_response
UNION ALL
SELECT 'duration_by_region_campaign', region_code, campaign_type, count(call_id), avg(duration_sec)
FROM calls GROUP BY region_code, campaign_type
