SELECT producer_id, reason, count(*) AS event_count, min(outbox_id) AS example_outbox_id,
       count(*) / any_value(sent) AS event_share
FROM (SELECT *, count(*) OVER (PARTITION BY producer_id) AS sent FROM $checked_outbox)
WHERE reason IS NOT NULL
GROUP BY producer_id, reason
