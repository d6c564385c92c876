-- The calls with their time and person, where these are readable.
SELECT *, {{call_ts}} AS call_ts,
       nullif(regexp_extract(client_id, '^client_(\d+)$', 1), '') AS person_no
FROM campaign_calls
