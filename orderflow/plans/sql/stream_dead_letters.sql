SELECT t.topic, t.partition_id, t.record_offset, r.reason, octet_length(t.record_value) AS value_bytes
FROM $records t JOIN $reasons r
  ON r.origin = t.topic AND r.partition_id = t.partition_id AND r.event_id = t.record_offset
