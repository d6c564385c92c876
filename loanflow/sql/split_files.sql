-- Each delivered file with its header and its records, as lists of fields.
SELECT file_name, delivered_at, content,
       coalesce(lines[1], []) AS header,
       list_transform(coalesce(lines[1], []), lambda name: lower(name)) AS names,
       lines[2:] AS records
FROM (
    SELECT *,
           list_transform(
               list_filter(regexp_split_to_array(content, '\r?\n'), lambda line: line <> ''),
               lambda line: list_transform(
                   regexp_extract_all(line || ',', '((?:[^,"]|"[^"]*")*),', 1),
                   lambda field: replace(field, '"', ''))) AS lines
    FROM application_files)
