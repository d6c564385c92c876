SELECT grouping(region_code, product_type, channel)::INTEGER AS rollup_level,
       region_code, product_type, channel,
       count(*) AS applications_count,
       count(DISTINCT customer_id) AS customers_count,
       sum(is_approved)::BIGINT AS approved_count,
       sum(requested_amount) AS total_requested_amount
FROM ({{cleaned_applications}})
GROUP BY CUBE (region_code, product_type, channel)
HAVING count(*) > 0
