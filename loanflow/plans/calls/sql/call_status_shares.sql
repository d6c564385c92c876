SELECT call_status, count(call_id) AS calls_count,
       count(call_id)::DOUBLE * 100 / sum(count(call_id)) OVER () AS share_percent
FROM campaign_calls
GROUP BY call_status
