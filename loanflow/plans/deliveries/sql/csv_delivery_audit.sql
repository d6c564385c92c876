SELECT file_name,
       len(records) AS data_lines,
       len(list_filter(records, lambda fields: len(fields) < len(names))) AS short_lines,
       len(list_filter(records, lambda fields: len(fields) > len(names))) AS long_lines,
       coalesce(array_to_string(list_sort(list_filter(
           expected, lambda name: NOT list_contains(names, name))), ','), '') AS missing_columns,
       coalesce(array_to_string(list_sort(list_filter(
           names, lambda name: NOT list_contains(expected, name))), ','), '') AS extra_columns,
       nullif(first(file_name) OVER (PARTITION BY content ORDER BY delivered_at, file_name),
              file_name) AS duplicate_of
FROM (SELECT *, {{application_columns}} AS expected FROM ({{split_files}}))
