SELECT count(call_id) AS calls_count FROM campaign_calls
