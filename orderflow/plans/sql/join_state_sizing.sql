SELECT time_bucket(INTERVAL 1 MINUTE, event_time) + to_minutes(age) AS at_time,
       count(*) FILTER (is_order) AS orders_held, count(*) FILTER (NOT is_order) AS payments_held,
       CAST(sum(value_bytes) AS BIGINT) AS bytes_held
FROM (
    SELECT true AS is_order, event_time, value_bytes, unnest([1, 2, 3, 4, 5]) AS age FROM $decoded_orders
    UNION ALL
    SELECT false, event_time, value_bytes, unnest([1, 2]) FROM $decoded_payments
)
GROUP BY ALL
