WITH ranked AS (
    SELECT product_type, is_approved,
           rank() OVER by_score + (count(*) OVER (PARTITION BY product_type, credit_score) - 1) / 2
               AS mid_rank,
           sum(is_approved) OVER by_score / nullif(sum(is_approved) OVER product, 0)
               - sum(1 - is_approved) OVER by_score / nullif(sum(1 - is_approved) OVER product, 0)
               AS gap
    FROM ({{cleaned_applications}})
    WHERE credit_score BETWEEN 300 AND 850
    WINDOW product AS (PARTITION BY product_type),
           by_score AS (PARTITION BY product_type ORDER BY credit_score)),
products AS (
    SELECT product_type, count(*) AS applications_count, sum(is_approved) AS approvals,
           sum(mid_rank * is_approved) AS rank_sum, max(abs(gap)) AS ks
    FROM ranked
    GROUP BY product_type)
SELECT product_type, applications_count,
       (rank_sum - approvals * (approvals + 1) / 2)
           / nullif(approvals * (applications_count - approvals), 0) AS auc,
       2 * auc - 1 AS gini, ks
FROM products
