SELECT region_code,
       (row_number() OVER (region ORDER BY total_approved_amount DESC, customer_id))::INTEGER
           AS customer_rank,
       customer_id, approved_count, total_approved_amount,
       100 * total_approved_amount / nullif(sum(total_approved_amount) OVER region, 0)
           AS region_share_percent
FROM (SELECT region_code, customer_id, count(*) AS approved_count,
             round(sum(approved_amount), 2) AS total_approved_amount
      FROM ({{cleaned_applications}})
      WHERE customer_id IS NOT NULL AND is_approved = 1 AND approved_amount > 0
      GROUP BY ALL)
WINDOW region AS (PARTITION BY region_code)
QUALIFY customer_rank <= 10
