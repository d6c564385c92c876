-- A parsed message's submission time, if it is readable.
CASE WHEN regexp_full_match(submitted_at, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ')
      AND submitted_at >= '0001'
     THEN try_cast(submitted_at AS TIMESTAMP) END
