SELECT message_id, target_table, reason, if(reason = 'bad_value', bad_column, NULL) AS column_name,
       raw_line
FROM parsed_message
WHERE NOT fits
