SELECT topic_partition, log_offset, {{message_fault}} AS reason, application_id,
       coalesce(octet_length(value), 0) AS value_bytes
FROM ({{messages}})
WHERE reason IS NOT NULL
