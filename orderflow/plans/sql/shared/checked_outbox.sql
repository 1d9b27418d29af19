SELECT e.*, r.reason
FROM event_outbox e LEFT JOIN $reasons r ON r.origin = 'outbox' AND r.event_id = e.outbox_id
