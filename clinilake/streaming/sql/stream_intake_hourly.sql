SELECT facility_id, date_trunc('hour', changed_at) AS hour_start,
       count(DISTINCT message_id) FILTER (sent_at <= changed_at + INTERVAL 24 HOUR) AS on_time,
       count(DISTINCT message_id) FILTER (sent_at > changed_at + INTERVAL 24 HOUR) AS late
FROM intake
WHERE changed_at IS NOT NULL
GROUP BY ALL
