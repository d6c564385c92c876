-- The calls that the export lacks, adds, repeats or holds with other values.
WITH compared AS (
    SELECT coalesce(s.call_id, c.call_id) AS call_id,
           count(DISTINCT s.call_id) AS source_rows,
           count(c.call_id) AS copy_rows,
           concat_ws(',',
               any_value('call_time') FILTER (s.call_time IS DISTINCT FROM c.call_time),
               any_value('client_id') FILTER (s.client_id IS DISTINCT FROM c.client_id),
               any_value('region_code') FILTER (s.region_code IS DISTINCT FROM c.region_code),
               any_value('campaign_type') FILTER (s.campaign_type IS DISTINCT FROM c.campaign_type),
               any_value('call_status') FILTER (s.call_status IS DISTINCT FROM c.call_status),
               any_value('client_response')
                   FILTER (s.client_response IS DISTINCT FROM c.client_response),
               any_value('duration_sec') FILTER (s.duration_sec IS DISTINCT FROM c.duration_sec),
               any_value('follow_up_required')
                   FILTER (s.follow_up_required IS DISTINCT FROM c.follow_up_required)) AS changed
    FROM campaign_calls s FULL JOIN calls_export c ON c.call_id = s.call_id
    GROUP BY 1
)
SELECT call_id, source_rows, copy_rows,
       CASE WHEN copy_rows = 0 THEN 'missing_in_copy'
            WHEN source_rows = 0 THEN 'missing_in_source'
            WHEN copy_rows > 1 THEN 'duplicated'
            WHEN changed <> '' THEN 'changed' END AS difference,
       CASE WHEN source_rows > 0 AND copy_rows > 0 THEN changed END AS changed_columns
FROM compared
WHERE difference IS NOT NULL
