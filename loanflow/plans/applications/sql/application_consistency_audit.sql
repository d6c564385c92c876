SELECT application_id, credit_score, risk_level,
       CASE WHEN credit_score >= 720 THEN 'low'
            WHEN credit_score >= 580 THEN 'medium'
            WHEN credit_score < 580 THEN 'high' END AS expected_risk_level,
       approved_amount,
       CASE WHEN is_approved = 1 THEN requested_amount ELSE 0 END AS expected_approved_amount,
       expected_risk_level IS NOT NULL
           AND risk_level IS DISTINCT FROM expected_risk_level AS risk_mismatch,
       expected_approved_amount IS NOT NULL
           AND approved_amount IS DISTINCT FROM expected_approved_amount AS amount_mismatch
FROM ({{cleaned_applications}})
WHERE risk_mismatch OR amount_mismatch
