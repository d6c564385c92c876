WITH updates AS (
    SELECT *, timezone('UTC', delivered_at)::DATE AS delivered FROM ({{cleaned_updates}})
),
days AS (SELECT DISTINCT delivered AS as_of_date FROM updates),
winners AS (
    SELECT *
    FROM days JOIN updates ON delivered <= as_of_date
    WHERE application_id IS NOT NULL
    QUALIFY update_seq = max(update_seq) OVER (PARTITION BY as_of_date, application_id)
),
originals AS (
    SELECT *, unnest((SELECT list(as_of_date) FROM days)) AS as_of_date
    FROM ({{cleaned_applications}})
)
SELECT as_of_date, region_code, {{region_measures}}
FROM (SELECT * FROM winners
      UNION ALL BY NAME
      SELECT * FROM originals ANTI JOIN winners USING (as_of_date, application_id))
GROUP BY as_of_date, region_code
