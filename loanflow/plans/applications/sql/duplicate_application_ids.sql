WITH versions AS (
    SELECT application_id, list_value(*COLUMNS(*)) AS cells FROM ({{application_texts}})
),
repeated AS (
    SELECT application_id, count(*) AS row_count, list(DISTINCT cells) AS versions
    FROM versions
    GROUP BY application_id
    HAVING count(*) > 1
)
SELECT application_id, row_count, row_count - 1 AS surplus_rows, len(versions) AS version_count,
       coalesce(array_to_string(list_filter(
           {{application_columns}},
           lambda name, place: list_bool_or(list_transform(
               versions, lambda cells: cells[place] IS DISTINCT FROM versions[1][place]))
       ), ','), '') AS differing_columns
FROM repeated
