WITH winners AS (
    SELECT * EXCLUDE (update_seq, delivered_at), update_seq
    FROM ({{cleaned_updates}})
    WHERE application_id IS NOT NULL
    QUALIFY update_seq = max(update_seq) OVER (PARTITION BY application_id)
)
SELECT * FROM winners
UNION ALL
SELECT *, NULL FROM ({{cleaned_applications}}) ANTI JOIN winners USING (application_id)
