SELECT region_code, decision_status,
       (row_number() OVER (stratum ORDER BY sha256(application_id)))::INTEGER AS draw_no,
       application_id,
       count(*) OVER stratum AS stratum_size
FROM (SELECT DISTINCT region_code, decision_status, application_id
      FROM ({{application_texts}})
      WHERE application_id IS NOT NULL)
WINDOW stratum AS (PARTITION BY region_code, decision_status)
QUALIFY draw_no <= (stratum_size + 99) // 100
