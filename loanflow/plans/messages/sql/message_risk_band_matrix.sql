SELECT *,
       message_count::DOUBLE * 100 / sum(message_count) OVER (PARTITION BY score_band)
           AS share_of_band_percent
FROM (
    SELECT CASE WHEN score >= 720 THEN 'low'
                WHEN score >= 580 THEN 'medium'
                WHEN score < 580 THEN 'high' END AS score_band,
           risk_level, count(*) AS message_count
    FROM ({{messages}})
    WHERE is_readable
    GROUP BY ALL)
