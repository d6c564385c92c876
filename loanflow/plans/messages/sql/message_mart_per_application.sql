SELECT {{message_mart_columns}} FROM ({{latest_messages}}) GROUP BY ALL
