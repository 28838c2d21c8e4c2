-- The deciding message of every changed appointment.
SELECT *, count(*) OVER (PARTITION BY appointment_id) AS changes
FROM appointment_line
WHERE change_kind IN ('insert', 'update', 'delete') AND appointment_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY appointment_id ORDER BY changed_at DESC NULLS LAST, message_id DESC)
