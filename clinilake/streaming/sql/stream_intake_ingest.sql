SELECT target_table, count(*) FILTER (fits) AS accepted, count(*) FILTER (NOT fits) AS rejected,
       max(sent_at) AS last_sent_at
FROM parsed_message
GROUP BY ALL
