-- The most basic broken rule of each invalid event.
SELECT origin, partition_id, event_id,
       arg_min(rule_name, list_position(
           ['kind', 'json', 'object', 'required', 'extra', 'type', 'min_length', 'minimum', 'enum'], rule_name
       )) AS reason
FROM $violations
GROUP BY ALL
