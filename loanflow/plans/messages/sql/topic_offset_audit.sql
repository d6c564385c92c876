SELECT topic_partition,
       min(log_offset) AS first_offset,
       max(log_offset) AS last_offset,
       count(*) AS message_count,
       count(*) FILTER (gap > 0) AS gap_count,
       max(log_offset) - min(log_offset) + 1 - count(*) AS missing_offsets,
       coalesce(max(gap), 0) AS largest_gap,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes,
       timezone('UTC', min(broker_ts)) AS first_broker_ts,
       timezone('UTC', max(broker_ts)) AS last_broker_ts
FROM (SELECT *, log_offset - 1 - lag(log_offset) OVER own AS gap
      FROM loan_messages
      WINDOW own AS (PARTITION BY topic_partition ORDER BY log_offset))
GROUP BY topic_partition
