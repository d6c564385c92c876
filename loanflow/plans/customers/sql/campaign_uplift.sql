WITH applications AS ({{cleaned_applications}}),
firsts AS (
    SELECT * FROM ({{typed_calls}})
    WHERE person_no IS NOT NULL AND call_ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY person_no, campaign_type ORDER BY call_ts, call_id) = 1),
outcomes AS (
    SELECT *, call_status IS NOT DISTINCT FROM 'answered' AS answered,
           EXISTS (FROM applications
                   WHERE customer_id = 'cust_' || person_no
                     AND event_ts BETWEEN call_ts AND call_ts + INTERVAL 168 HOUR) AS applied
    FROM firsts),
strata AS (
    SELECT campaign_type,
           count(*) FILTER (answered) AS reached,
           count(*) FILTER (answered AND applied) AS reached_applied,
           count(*) FILTER (NOT answered) AS unreached,
           count(*) FILTER (NOT answered AND applied) AS unreached_applied
    FROM outcomes
    GROUP BY campaign_type, region_code, date_trunc('week', call_ts))
SELECT campaign_type,
       sum(reached)::BIGINT AS reached_count,
       sum(reached_applied)::BIGINT AS reached_applied_count,
       sum(unreached)::BIGINT AS unreached_count,
       sum(unreached_applied)::BIGINT AS unreached_applied_count,
       100 * sum((reached_applied * unreached - unreached_applied * reached)
                 / (reached + unreached))
           / nullif(sum(reached * unreached / (reached + unreached)), 0) AS uplift_points
FROM strata
GROUP BY campaign_type
