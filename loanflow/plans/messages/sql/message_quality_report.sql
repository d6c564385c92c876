SELECT unnest(['flat_rows_count', 'unique_applications_count', 'unique_customers_count',
               'regions_count', 'risk_levels_count']) AS metric_name,
       unnest([count(*), count(DISTINCT [application_id]), count(DISTINCT [customer_id]),
               count(DISTINCT [region_code]), count(DISTINCT [risk_level])])::VARCHAR
           AS metric_value
FROM ({{flat_messages}})
