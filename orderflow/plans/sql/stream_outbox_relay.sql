SELECT outbox_id, CASE WHEN reason IS NULL THEN kind || 's' ELSE 'quarantine' END AS destination, reason
FROM $checked_outbox
