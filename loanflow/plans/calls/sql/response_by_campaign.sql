SELECT campaign_type, client_response, count(call_id) AS calls_count
FROM campaign_calls
GROUP BY campaign_type, client_response
