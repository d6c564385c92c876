SELECT * EXCLUDE (topic_partition, log_offset, document_no) FROM ({{flat_messages}})
