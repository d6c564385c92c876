WITH counted AS (
    SELECT call_id, client_id, campaign_type, call_ts,
           count(*) OVER week_before AS calls_7d,
           count(*) FILTER (call_status = 'answered' AND client_response = 'not_interested')
               OVER week_before AS refusals_7d
    FROM ({{typed_calls}})
    WHERE person_no IS NOT NULL AND call_ts IS NOT NULL
    WINDOW week_before AS (
        PARTITION BY person_no ORDER BY call_ts
        RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND INTERVAL 1 SECOND PRECEDING))
SELECT *, 'called_after_refusal' AS rule_name FROM counted WHERE refusals_7d > 0
UNION ALL
SELECT *, 'too_many_calls' FROM counted WHERE calls_7d >= 7
