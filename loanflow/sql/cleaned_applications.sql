-- The cleaned layer of the application feed.
WITH raw AS (FROM loan_applications) {{clean_raw}}
