-- The records of the files that have all 14 columns, bound by header name.
SELECT file_name,
       cells[1] AS application_id, cells[2] AS event_time, cells[3] AS customer_id,
       cells[4] AS region_code, cells[5] AS product_type, cells[6] AS requested_amount,
       cells[7] AS term_months, cells[8] AS credit_score, cells[9] AS risk_level,
       cells[10] AS decision_status, cells[11] AS approved_amount, cells[12] AS channel,
       cells[13] AS employee_review_flag, cells[14] AS processing_time_sec,
       is_malformed
FROM (
    SELECT file_name,
           list_transform({{application_columns}},
                          lambda name: nullif(fields[list_position(names, name)], '')) AS cells,
           len(fields) <> len(names) AS is_malformed
    FROM (SELECT file_name, names, unnest(records) AS fields
          FROM ({{split_files}})
          WHERE list_has_all(names, {{application_columns}})))
