-- Each application's first manual review, and when it was decided.
WITH log AS ({{messages}})
SELECT r.region_code, r.broker_ts AS opened_at,
       (SELECT min(d.broker_ts) FROM log d
        WHERE d.application_id = r.application_id
          AND d.decision_status IN ('approved', 'rejected')
          AND d.log_no > r.log_no) AS decided_at
FROM (FROM log
      WHERE application_id IS NOT NULL AND decision_status = 'manual_review'
      QUALIFY log_no = min(log_no) OVER (PARTITION BY application_id)) r
