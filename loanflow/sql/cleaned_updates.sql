-- The application updates, typed like the cleaned layer.
WITH raw AS (FROM application_updates) {{clean_raw}}
