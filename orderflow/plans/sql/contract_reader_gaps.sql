SELECT r.reason IS NULL AS is_valid,
       CASE WHEN o.order_id IS NULL THEN 'dropped'
            WHEN user_name IS NULL OR item IS NULL OR quantity IS NULL OR price IS NULL THEN 'partial'
            ELSE 'complete' END AS read_result,
       coalesce(length(user_name) <= 100, false) AS user_fits,
       count(*) AS record_count
FROM order_topic t
LEFT JOIN $decoded_orders o USING (partition_id, record_offset)
LEFT JOIN $reasons r
  ON r.origin = 'orders' AND r.partition_id = t.partition_id AND r.event_id = t.record_offset
GROUP BY ALL
