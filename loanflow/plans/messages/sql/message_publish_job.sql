SELECT loan_no,
       printf('loan_%08d', loan_no) AS application_id,
       to_json({
           'application_id': printf('loan_%08d', loan_no),
           'customer': {'customer_id': customer_id, 'region': region_code},
           'loan': {'amount': amount, 'term_months': term_months},
           'scoring': {'score': score, 'risk_level': risk_level},
           'documents': documents,
           'decision_status': decision_status,
           'submitted_at': strftime(TIMESTAMP '2026-05-01' + to_seconds(submit_offset_sec),
                                    '%Y-%m-%dT%H:%M:%SZ')
       })::VARCHAR AS value
FROM message_outbox
