WITH checked AS (
    SELECT [event_ts::DATE::VARCHAR, channel, region_code, product_type] AS own_values,
           unnest(['null_application_id', 'null_customer_id', 'negative_requested_amount',
                   'negative_approved_amount', 'invalid_credit_score']) AS rule_name,
           unnest([application_id IS NULL, customer_id IS NULL, requested_amount < 0,
                   approved_amount < 0, credit_score NOT BETWEEN 300 AND 850]) AS broken
    FROM ({{cleaned_applications}})),
placed AS (
    SELECT *, ['event_date', 'channel', 'region_code', 'product_type'] AS dimensions,
           unnest([1, 2, 3, 4, 1, 1, 1, 2, 2, 3]) AS one,
           unnest([NULL, NULL, NULL, NULL, 2, 3, 4, 3, 4, 4]) AS other
    FROM checked),
slices AS (
    SELECT dimensions[one] AS dimension_1, own_values[one] AS value_1,
           dimensions[other] AS dimension_2, own_values[other] AS value_2,
           count(*) AS row_count, rule_name, count(*) FILTER (broken) AS bad_rows
    FROM placed
    GROUP BY ALL),
feed AS (
    SELECT rule_name, 100 * count(*) FILTER (broken) / count(*) AS feed_percent
    FROM checked
    GROUP BY rule_name)
SELECT slices.*, 100 * bad_rows / row_count AS bad_percent, feed_percent,
       bad_rows - row_count * feed_percent / 100 AS excess_rows
FROM slices JOIN feed USING (rule_name)
WHERE bad_rows >= 5
  AND 100 * (bad_rows + 1.96 ** 2 / 2
             - 1.96 * sqrt(bad_rows * (row_count - bad_rows) / row_count + 1.96 ** 2 / 4))
          / (row_count + 1.96 ** 2) >= 3 * feed_percent
