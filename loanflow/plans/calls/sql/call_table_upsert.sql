WITH imported AS ({{newest_import_lines}})
SELECT imported.*,
       CASE WHEN kept.call_id IS NULL THEN 'inserted'
            WHEN imported IS DISTINCT FROM kept THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM imported LEFT JOIN campaign_calls kept ON kept.call_id = imported.call_id
UNION ALL
SELECT *, 'unchanged' FROM campaign_calls ANTI JOIN imported USING (call_id)
