-- Each application's last message.
SELECT * FROM ({{messages}})
WHERE application_id IS NOT NULL
QUALIFY log_no = max(log_no) OVER (PARTITION BY application_id)
