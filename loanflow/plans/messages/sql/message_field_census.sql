WITH RECURSIVE nodes (log_no, broker_ts, path, node) AS (
    SELECT log_no, broker_ts, '', body FROM ({{messages}}) WHERE is_readable
    UNION ALL
    SELECT log_no, broker_ts,
           path || coalesce('.' || unnest(json_keys(node)), '[]'),
           unnest(json_extract(node, '$.*') || json_extract(node, '$[*]'))
    FROM nodes
)
SELECT path[2:] AS json_path,
       CASE WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN json_type(node) = 'VARCHAR' THEN 'string'
            ELSE lower(json_type(node)) END AS json_type,
       count(DISTINCT log_no) AS message_count,
       min(broker_ts) AS first_seen,
       max(broker_ts) AS last_seen
FROM nodes
WHERE path <> ''
GROUP BY ALL
