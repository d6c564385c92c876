WITH weeks AS (
    SELECT product_type, (event_ts::DATE - DATE '2026-05-01') // 7 AS week_no,
           count(*) AS n, histogram(least((credit_score - 300) // 50, 10)) AS bins
    FROM ({{cleaned_applications}})
    WHERE credit_score BETWEEN 300 AND 850 AND event_ts >= TIMESTAMP '2026-05-01'
    GROUP BY ALL
),
shares AS (
    SELECT product_type, week_no, n, bin, (coalesce(bins[bin], 0)::DOUBLE + 0.5) / (n + 5.5) AS part
    FROM (SELECT *, unnest(range(11))::INTEGER AS bin FROM weeks)
)
SELECT s.product_type, DATE '2026-05-01' + (7 * s.week_no)::INTEGER AS week_start,
       s.n AS applications_count,
       sum((s.part - baseline.part) * ln(s.part / baseline.part)) AS stability_index
FROM shares s
LEFT JOIN shares baseline
  ON baseline.product_type IS NOT DISTINCT FROM s.product_type
 AND baseline.bin = s.bin
 AND baseline.week_no = 0
GROUP BY s.product_type, s.week_no, s.n
