WITH usable AS (
    SELECT date_id, min(date_id) OVER (PARTITION BY day) AS lowest FROM real_date
    UNION ALL
    SELECT date_id, date_id FROM calendar WHERE day_no IS NULL OR month_no IS NULL OR year_no IS NULL
),
bookings AS (
    SELECT appointment.*,
           scheduled.lowest AS new_scheduled, attended.lowest AS new_attended,
           requested.lowest AS new_requested,
           CASE upper(trim(status, ' '))
               WHEN 'ATENDIDO' THEN 'Atendido'
               WHEN 'AUSENTE' THEN 'Ausente'
               WHEN 'CANCELADO' THEN 'Cancelado'
               ELSE status
           END AS new_status
    FROM appointment
    LEFT JOIN usable AS scheduled ON scheduled.date_id = scheduled_date_id
    LEFT JOIN usable AS attended ON attended.date_id = attended_date_id
    LEFT JOIN usable AS requested ON requested.date_id = requested_date_id
),
payments AS (SELECT * FROM payment LEFT JOIN usable USING (date_id)),
removed (table_name, row_key, kept_key) AS (
    SELECT 'appointment', appointment_id,
           min(appointment_id) OVER (
               PARTITION BY patient_id, doctor_specialty_id, facility_id, new_scheduled,
                            new_attended, new_requested, reason_id, prescription_id, new_status,
                            scheduled_time, attended_time
           ) AS first_key
    FROM bookings
    WHERE patient_id IS NOT NULL AND new_scheduled IS NOT NULL
    QUALIFY first_key < appointment_id
    UNION ALL
    SELECT 'payment', payment_id,
           min(payment_id) OVER (PARTITION BY prescription_id, lowest, amount) AS first_key
    FROM payments
    WHERE prescription_id IS NOT NULL AND lowest IS NOT NULL AND amount IS NOT NULL
    QUALIFY first_key < payment_id
),
cells (table_name, row_key, column_name, old_value, new_value) AS (
    SELECT 'appointment', appointment_id, 'status', status, new_status FROM bookings
    UNION ALL
    SELECT 'appointment', appointment_id, 'scheduled_date_id', scheduled_date_id, new_scheduled
    FROM bookings
    UNION ALL
    SELECT 'appointment', appointment_id, 'attended_date_id', attended_date_id, new_attended
    FROM bookings
    UNION ALL
    SELECT 'appointment', appointment_id, 'requested_date_id', requested_date_id, new_requested
    FROM bookings
    UNION ALL
    SELECT 'payment', payment_id, 'date_id', date_id, lowest FROM payments
    UNION ALL
    SELECT 'prescription', prescription_id, 'date_id', date_id, lowest
    FROM prescription LEFT JOIN usable USING (date_id)
    UNION ALL
    SELECT 'patient', patient_id, 'birth_date_id', birth_date_id, lowest
    FROM patient LEFT JOIN usable ON date_id = birth_date_id
)
SELECT *, NULL::BIGINT AS kept_key
FROM cells ANTI JOIN removed USING (table_name, row_key)
WHERE old_value IS DISTINCT FROM new_value
UNION ALL
SELECT table_name, row_key, NULL, NULL, NULL, kept_key FROM removed
