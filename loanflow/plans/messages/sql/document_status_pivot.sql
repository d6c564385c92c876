SELECT document_type, decision_status,
       count(DISTINCT application_id) AS applications_count,
       count(*) FILTER (status = 'verified') AS verified_count,
       count(*) FILTER (status = 'pending') AS pending_count,
       count(*) FILTER (status = 'rejected') AS rejected_count,
       count(*) - verified_count - pending_count - rejected_count AS other_count
FROM (SELECT *, entry ->> '$.type' AS document_type, entry ->> '$.status' AS status
      FROM (SELECT *, unnest(documents) AS entry FROM ({{latest_messages}})))
GROUP BY document_type, decision_status
