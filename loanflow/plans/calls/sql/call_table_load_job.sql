SELECT * FROM ({{newest_import_lines}})
