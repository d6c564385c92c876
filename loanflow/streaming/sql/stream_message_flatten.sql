SELECT * FROM ({{flat_messages}})
