WITH records AS (
    SELECT 'loan_messages' AS feed, {{submitted_ts}} AS happened, broker_ts AS arrived
    FROM ({{messages}})
    UNION ALL
    SELECT 'application_updates', event_ts, timezone('UTC', delivered_at)
    FROM ({{cleaned_updates}})
    UNION ALL
    SELECT 'call_imports', {{call_ts}}, timezone('UTC', imported_at) FROM call_imports
)
SELECT feed, arrival_date, n AS value_count,
       delays[(50 * n + 99) // 100] AS p50_sec,
       delays[(90 * n + 99) // 100] AS p90_sec,
       delays[(99 * n + 99) // 100] AS p99_sec,
       delays[n] AS max_sec
FROM (
    SELECT feed, arrived::DATE AS arrival_date, count(*) AS n,
           list_sort(list((floor(epoch(arrived)) - epoch(happened))::BIGINT)) AS delays
    FROM records
    WHERE happened IS NOT NULL
    GROUP BY feed, arrival_date)
