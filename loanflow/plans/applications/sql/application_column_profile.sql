WITH raw AS (SELECT *, list_value(*COLUMNS(*)) AS texts FROM ({{application_texts}})),
cells AS (
    SELECT *, unnest({{application_columns}}) AS column_name, unnest(texts) AS cell
    FROM ({{clean_raw}})
),
typed AS (
    SELECT column_name, cell, [cell] AS boxed,
           CASE column_name
               WHEN 'requested_amount' THEN requested_amount
               WHEN 'approved_amount' THEN approved_amount
               WHEN 'term_months' THEN term_months
               WHEN 'credit_score' THEN credit_score
               WHEN 'processing_time_sec' THEN processing_time_sec END AS number,
           CASE WHEN column_name = 'event_time' THEN event_ts IS NULL
                WHEN column_name = 'employee_review_flag' THEN employee_review_flag IS NULL
                WHEN column_name IN ('requested_amount', 'approved_amount', 'term_months',
                                     'credit_score', 'processing_time_sec')
                THEN number IS NULL END AS types_to_null
    FROM cells
)
SELECT column_name,
       count(boxed) - count(cell) AS null_count,
       count(cell) FILTER (types_to_null) AS unreadable_count,
       count(DISTINCT boxed) AS distinct_count,
       max(length(cell))::INTEGER AS max_length,
       min(number) AS min_number,
       max(number) AS max_number
FROM (SELECT unnest({{application_columns}}) AS column_name) LEFT JOIN typed USING (column_name)
GROUP BY column_name
