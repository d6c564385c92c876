WITH numbered AS (
    SELECT call_id, difference, regexp_extract(call_id, '\d{0,18}$') AS digits,
           left(call_id, length(call_id) - length(digits)) AS stem, length(digits) AS width,
           ('0' || digits)::BIGINT AS number
    FROM ({{export_differences}})),
islands AS (
    SELECT *, number - row_number() OVER (
                  PARTITION BY difference, stem, width ORDER BY number) AS island
    FROM numbered)
SELECT difference, min(call_id) AS first_call_id, max(call_id) AS last_call_id,
       count(*) AS key_count
FROM islands
GROUP BY difference, stem, width, island
