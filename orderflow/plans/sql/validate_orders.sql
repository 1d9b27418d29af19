SELECT event_id AS outbox_id, field_name, rule_name
FROM $violations
WHERE origin = 'outbox' AND kind = 'order'
