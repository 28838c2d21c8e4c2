-- The appointment table after all changes.
SELECT *, NULL::BIGINT AS source_message_id
FROM appointment ANTI JOIN latest_change USING (appointment_id)
UNION ALL
SELECT * EXCLUDE (message_id, change_kind, changed_at, changes), message_id
FROM latest_change
WHERE change_kind <> 'delete'
