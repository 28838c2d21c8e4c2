-- Fitting appointment messages as typed rows.
SELECT message_id, change_kind, changed_at, row_key AS appointment_id,
       try_cast(fields[2] AS BIGINT) AS patient_id,
       try_cast(fields[3] AS BIGINT) AS doctor_specialty_id,
       try_cast(fields[4] AS BIGINT) AS facility_id,
       try_cast(fields[5] AS BIGINT) AS scheduled_date_id,
       try_cast(fields[6] AS BIGINT) AS attended_date_id,
       try_cast(fields[7] AS BIGINT) AS requested_date_id,
       try_cast(fields[8] AS BIGINT) AS reason_id,
       try_cast(fields[9] AS BIGINT) AS prescription_id,
       fields[10] AS status, fields[11] AS scheduled_time, fields[12] AS attended_time
FROM parsed_message
WHERE target_table = 'appointment' AND fits
