WITH headings AS (
    SELECT file_name, unnest(header) AS column_name, generate_subscripts(header, 1) AS column_no
    FROM ({{split_files}})
),
cells AS (
    SELECT file_name, nullif(unnest(fields), '') AS cell,
           generate_subscripts(fields, 1) AS column_no
    FROM (SELECT file_name, unnest(records) AS fields FROM ({{split_files}}))
)
SELECT file_name, column_no::INTEGER AS column_no, column_name, count(cell) AS value_count,
       CASE
           WHEN count(cell) = 0 THEN 'string'
           WHEN bool_and(regexp_full_match(cell, ' *[+-]?\d+ *')
                         AND try_cast(cell AS INTEGER) IS NOT NULL) THEN 'int'
           WHEN bool_and(regexp_full_match(cell, ' *[+-]?\d+ *')
                         AND try_cast(cell AS BIGINT) IS NOT NULL) THEN 'bigint'
           WHEN bool_and(regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                         AND coalesce(isfinite(try_cast(cell AS DOUBLE)), false)) THEN 'double'
           WHEN bool_and(regexp_full_match(cell, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                         AND cell >= '0001'
                         AND try_cast(cell AS TIMESTAMP) IS NOT NULL) THEN 'timestamp'
           WHEN bool_and(lower(trim(cell, ' ')) IN ('true', 'false')) THEN 'boolean'
           ELSE 'string'
       END AS inferred_type
FROM headings LEFT JOIN (FROM cells WHERE cell IS NOT NULL) USING (file_name, column_no)
GROUP BY file_name, column_no, column_name
