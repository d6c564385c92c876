WITH applications AS (
    SELECT is_approved, risk_level, product_type, channel, region_code,
           CASE WHEN credit_score >= 720 THEN 'low'
                WHEN credit_score >= 580 THEN 'medium'
                WHEN credit_score IS NOT NULL THEN 'high' END AS score_band,
           CASE WHEN term_months < 1 THEN 0
                WHEN term_months > 120 THEN -1
                ELSE term_months END::VARCHAR AS term,
           CASE WHEN credit_score BETWEEN 300 AND 850
                THEN credit_score // 20 * 20 END::VARCHAR AS score_class,
           CASE WHEN requested_amount > 0
                THEN floor(2 * log2(requested_amount))::BIGINT END::VARCHAR AS amount
    FROM ({{cleaned_applications}})
),
levels AS (
    SELECT factor, level, count(*) AS applications_count,
           100 * avg(is_approved) AS approval_rate_percent,
           (sum(is_approved) + 0.5) / (SELECT sum(is_approved) + 0.5 FROM applications) AS approved,
           (sum(1 - is_approved) + 0.5)
               / (SELECT sum(1 - is_approved) + 0.5 FROM applications) AS others
    FROM applications
        UNPIVOT INCLUDE NULLS (level FOR factor IN (COLUMNS(* EXCLUDE (is_approved))))
    GROUP BY factor, level
)
SELECT factor, level, applications_count, approval_rate_percent,
       ln(approved / others) AS weight_of_evidence,
       sum((approved - others) * ln(approved / others)) OVER (PARTITION BY factor)
           AS information_value
FROM levels
