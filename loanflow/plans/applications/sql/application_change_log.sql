WITH originals AS (
    SELECT DISTINCT ON (application_id) *
    FROM ({{application_texts}})
    ORDER BY ALL DESC NULLS LAST
),
versions AS (
    FROM originals
    UNION ALL BY NAME
    SELECT update_seq, timezone('UTC', delivered_at) AS delivered_at,
           nullif(COLUMNS(* EXCLUDE (update_seq, delivered_at)), '')
    FROM application_updates
)
SELECT update_seq, delivered_at, application_id, column_name,
       lag(text) OVER in_order AS old_value,
       text AS new_value
FROM versions UNPIVOT INCLUDE NULLS (
    text FOR column_name IN (COLUMNS(* EXCLUDE (update_seq, delivered_at, application_id))))
WHERE application_id IS NOT NULL
WINDOW in_order AS (PARTITION BY application_id, column_name ORDER BY update_seq NULLS FIRST)
QUALIFY row_number() OVER in_order > 1 AND old_value IS DISTINCT FROM new_value
