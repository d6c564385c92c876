-- Every message with its parsed fields, and log_no for its place in log order.
SELECT topic_partition, log_offset, timezone('UTC', broker_ts) AS broker_ts, value, body,
       row_number() OVER (ORDER BY broker_ts, topic_partition, log_offset) AS log_no,
       body IS NOT NULL AS is_readable,
       body ->> '$.application_id' AS application_id,
       body ->> '$.customer.customer_id' AS customer_id,
       body ->> '$.customer.region' AS region_code,
       integers[1] AS amount,
       integers[2] AS term_months,
       integers[3] AS score,
       body ->> '$.scoring.risk_level' AS risk_level,
       coalesce(json_extract(body, '$.documents[*]'), []) AS documents,
       body ->> '$.decision_status' AS decision_status,
       body ->> '$.submitted_at' AS submitted_at
FROM (
    SELECT *,
           list_transform(
               json_extract(body, ['$.loan.amount', '$.loan.term_months', '$.scoring.score']),
               lambda x: CASE WHEN json_type(x) IN ('BIGINT', 'UBIGINT')
                              THEN try_cast(x::VARCHAR AS INTEGER) END) AS integers
    FROM (
        SELECT *, CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS body
        FROM (SELECT *, try_cast(try(decode(value)) AS JSON) AS parsed FROM loan_messages)))
