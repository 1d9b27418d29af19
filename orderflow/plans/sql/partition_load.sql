SELECT topic, partition_id, count(*) AS record_count,
       min(record_offset) AS first_offset, max(record_offset) AS last_offset,
       CAST(sum(coalesce(octet_length(record_value), 0)) AS BIGINT) AS value_bytes,
       max(record_time) AS newest_time,
       count(*) / sum(count(*)) OVER (PARTITION BY topic) AS record_share
FROM $records
GROUP BY topic, partition_id
