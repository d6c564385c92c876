-- Each call's valid import line with the highest import_seq.
SELECT * EXCLUDE (import_seq) REPLACE (try_cast(duration_sec AS BIGINT) AS duration_sec)
FROM (SELECT import_seq, nullif(COLUMNS(* EXCLUDE (import_seq, imported_at)), '') FROM call_imports)
WHERE call_id IS NOT NULL
  AND (duration_sec IS NULL
       OR regexp_full_match(duration_sec, ' *\d+ *')
          AND try_cast(duration_sec AS UINTEGER) IS NOT NULL)
QUALIFY import_seq = max(import_seq) OVER (PARTITION BY call_id)
