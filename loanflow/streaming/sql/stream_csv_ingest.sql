WITH raw AS (SELECT * EXCLUDE (is_malformed) FROM ({{accepted_lines}})) {{clean_raw}}
