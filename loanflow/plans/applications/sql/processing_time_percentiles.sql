SELECT channel, decision_status, n AS value_count,
       times[(50 * n + 99) // 100] AS p50_sec,
       times[(90 * n + 99) // 100] AS p90_sec,
       times[(99 * n + 99) // 100] AS p99_sec,
       times[n] AS max_sec
FROM (
    SELECT channel, decision_status, count(*) AS n, list_sort(list(processing_time_sec)) AS times
    FROM ({{cleaned_applications}})
    WHERE processing_time_sec IS NOT NULL
    GROUP BY channel, decision_status)
