SELECT call_id, rule_name, raw_value
FROM ({{typed_calls}}), LATERAL (VALUES
    ('response_without_answer', client_response,
     call_status IS DISTINCT FROM 'answered' AND client_response <> 'no_response'),
    ('bad_call_time', call_time, call_ts IS NULL),
    ('bad_client_id', client_id, person_no IS NULL),
    ('bad_duration', duration_sec::VARCHAR, coalesce(duration_sec, 0) NOT BETWEEN 5 AND 900),
    ('bad_follow_up_flag', follow_up_required,
     lower(trim(coalesce(follow_up_required, ''), ' ')) NOT IN ('true', 'false'))
) rules (rule_name, raw_value, broken)
WHERE broken
