WITH visit AS (
    SELECT *, coalesce(scheduled_on - lag(scheduled_on) OVER by_date > 30, true) AS starts
    FROM booking
    WHERE came AND patient_id IS NOT NULL AND scheduled_on IS NOT NULL
    WINDOW by_date AS (PARTITION BY patient_id ORDER BY scheduled_on, appointment_id)
), placed AS (
    SELECT *, (sum(starts::INT) OVER (PARTITION BY patient_id ORDER BY scheduled_on))::INT
              AS episode_no
    FROM visit
), priced AS (
    SELECT patient_id, episode_no, sum(price) AS prices
    FROM (SELECT DISTINCT patient_id, episode_no, prescription_id FROM placed)
    JOIN prescription_item USING (prescription_id)
    GROUP BY ALL
)
SELECT patient_id, episode_no, min(scheduled_on) AS first_on, max(scheduled_on) AS last_on,
       count(*) AS visits, coalesce(any_value(prices), 0)::BIGINT AS cost
FROM placed LEFT JOIN priced USING (patient_id, episode_no)
GROUP BY ALL
