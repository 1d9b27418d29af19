SELECT topic, partition_id, record_offset + 1 AS first_missing, lead(record_offset) OVER along - 1 AS last_missing,
       lead(record_offset) OVER along - record_offset - 1 AS missing_count,
       record_time AS time_before, lead(record_time) OVER along AS time_after
FROM $records
WINDOW along AS (PARTITION BY topic, partition_id ORDER BY record_offset)
QUALIFY missing_count > 0
