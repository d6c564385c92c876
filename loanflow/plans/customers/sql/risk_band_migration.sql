WITH scores AS (
    SELECT customer_id, event_ts, max(credit_score) AS score,
           CASE WHEN score >= 720 THEN 'low' WHEN score >= 580 THEN 'medium' ELSE 'high' END AS band
    FROM ({{cleaned_applications}})
    WHERE customer_id IS NOT NULL AND event_ts IS NOT NULL AND credit_score BETWEEN 300 AND 850
    GROUP BY customer_id, event_ts),
moves AS (
    SELECT lag(band) OVER own AS from_band, band AS to_band, score - lag(score) OVER own AS change
    FROM scores
    WINDOW own AS (PARTITION BY customer_id ORDER BY event_ts))
SELECT from_band, to_band, count(*) AS moves_count, avg(change) AS avg_score_change,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY from_band) AS share_of_band_percent
FROM moves
WHERE from_band IS NOT NULL
GROUP BY from_band, to_band
