SELECT {{message_mart_columns}} FROM ({{flat_messages}}) GROUP BY ALL
