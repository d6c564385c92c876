WITH calls AS ({{newest_import_lines}})
SELECT * FROM ({{charts_of_calls}}) WHERE calls_count > 0
