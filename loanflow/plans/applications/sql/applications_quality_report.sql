WITH cleaned AS ({{cleaned_applications}})
SELECT unnest(['input_rows', 'null_application_id', 'null_customer_id',
               'negative_requested_amount', 'negative_approved_amount', 'invalid_credit_score',
               'duplicate_application_id', 'min_event_time', 'max_event_time']) AS metric_name,
       unnest([count(*)::VARCHAR,
               (count(*) - count(application_id))::VARCHAR,
               (count(*) - count(customer_id))::VARCHAR,
               (count(*) FILTER (requested_amount < 0))::VARCHAR,
               (count(*) FILTER (approved_amount < 0))::VARCHAR,
               (count(*) FILTER (credit_score NOT BETWEEN 300 AND 850))::VARCHAR,
               (count(*) - count(DISTINCT [application_id]))::VARCHAR,
               min(event_ts)::VARCHAR,
               max(event_ts)::VARCHAR]) AS metric_value
FROM cleaned
