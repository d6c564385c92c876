WITH scores AS (
    SELECT product_type, credit_score AS score, count(*) AS n,
           sum(requested_amount) AS requested, sum(is_approved) AS approvals
    FROM ({{cleaned_applications}})
    WHERE credit_score BETWEEN 300 AND 850
    GROUP BY ALL
)
SELECT cutoff.product_type, cutoff.score AS cutoff_score,
       (sum(s.n) FILTER (s.score >= cutoff.score))::BIGINT AS passing_count,
       passing_count::DOUBLE * 100 / sum(s.n) AS passing_percent,
       sum(s.requested) FILTER (s.score >= cutoff.score) AS passing_requested_amount,
       coalesce(sum(s.approvals) FILTER (s.score < cutoff.score), 0)::BIGINT AS approvals_lost
FROM scores cutoff JOIN scores s ON s.product_type IS NOT DISTINCT FROM cutoff.product_type
GROUP BY cutoff.product_type, cutoff.score
