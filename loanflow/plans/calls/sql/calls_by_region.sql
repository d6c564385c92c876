SELECT region_code, count(call_id) AS calls_count FROM campaign_calls GROUP BY region_code
