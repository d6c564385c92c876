WITH marked AS (
    SELECT *, [decision_status] IS DISTINCT FROM lag([decision_status]) OVER own AS is_change
    FROM ({{messages}})
    WHERE application_id IS NOT NULL
    WINDOW own AS (PARTITION BY application_id ORDER BY log_no)
),
runs AS (
    SELECT application_id, version_no, decision_status,
           min(broker_ts) AS valid_from, count(*) AS message_count
    FROM (SELECT *, count(*) FILTER (is_change) OVER own AS version_no
          FROM marked
          WINDOW own AS (PARTITION BY application_id ORDER BY log_no))
    GROUP BY ALL
)
SELECT application_id, version_no::INTEGER AS version_no, decision_status,
       lag(decision_status) OVER own AS previous_status,
       valid_from, lead(valid_from) OVER own AS valid_to, message_count
FROM runs
WINDOW own AS (PARTITION BY application_id ORDER BY version_no)
