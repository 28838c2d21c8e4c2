SELECT appointment_id, message_id, changed_at, status, scheduled_date_id,
       change_kind = 'delete' AS deleted, changes
FROM latest_change
