WITH marked AS (
    SELECT *,
           lag(call_status) OVER own = 'answered'
               OR call_ts > lag(call_ts) OVER own + INTERVAL 3600 SECOND AS starts_anew
    FROM ({{typed_calls}})
    WHERE call_ts IS NOT NULL AND person_no IS NOT NULL
    WINDOW own AS (PARTITION BY client_id, campaign_type ORDER BY call_ts, call_id)
),
numbered AS (
    SELECT *, count(*) FILTER (starts_anew) OVER own AS sequence_no
    FROM marked
    WINDOW own AS (PARTITION BY client_id, campaign_type ORDER BY call_ts, call_id)
)
SELECT first(call_id ORDER BY call_ts, call_id) AS first_call_id, client_id, campaign_type,
       min(call_ts) AS started_at, max(call_ts) AS last_call_at, count(*) AS attempts,
       coalesce(bool_or(call_status = 'answered'), false) AS reached
FROM numbered
GROUP BY client_id, campaign_type, sequence_no
