WITH visit AS (
    SELECT doctor_id, attended_at,
           attended_at > lag(attended_at) OVER by_time + INTERVAL 3600 SECOND AS after_pause
    FROM booking
    WHERE came AND doctor_id IS NOT NULL AND attended_at IS NOT NULL
    WINDOW by_time AS (PARTITION BY doctor_id ORDER BY attended_at)
)
SELECT doctor_id, min(attended_at) AS started_at, max(attended_at) AS ended_at, count(*) AS visits
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY doctor_id ORDER BY attended_at)
              AS pauses
    FROM visit
)
GROUP BY doctor_id, pauses
