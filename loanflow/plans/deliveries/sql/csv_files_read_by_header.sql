SELECT * FROM ({{accepted_lines}})
