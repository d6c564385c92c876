-- A call's start, if its time is readable.
CASE WHEN regexp_full_match(call_time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ')
      AND call_time >= '0001'
     THEN try_cast(call_time AS TIMESTAMP) END
