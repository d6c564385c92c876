SELECT region_code, campaign_type, avg(duration_sec) AS avg_duration_sec,
       count(call_id) AS calls_count
FROM campaign_calls
GROUP BY region_code, campaign_type
