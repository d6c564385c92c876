WITH weeks AS (
    SELECT customer_id, date_trunc('week', event_ts)::DATE AS week,
           min(week) OVER (PARTITION BY customer_id) AS cohort_week
    FROM ({{cleaned_applications}})
    WHERE customer_id IS NOT NULL AND year(event_ts) <> 1970
)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS week_no,
       count(DISTINCT customer_id) AS customers_count,
       100 * customers_count / cohort_size AS share_of_cohort_percent
FROM weeks
JOIN (SELECT cohort_week, count(DISTINCT customer_id) AS cohort_size FROM weeks GROUP BY ALL)
    USING (cohort_week)
GROUP BY cohort_week, week_no, cohort_size
UNION ALL
SELECT NULL, NULL, count(DISTINCT customer_id) AS customers_count, 100
FROM ({{cleaned_applications}})
WHERE year(event_ts) = 1970
HAVING customers_count > 0
