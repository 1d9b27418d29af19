SELECT delay_seconds, count(order_id) AS total_orders, count(*) FILTER (is_lost) AS lost_orders,
       round(coalesce(sum(quantity * price) FILTER (is_lost AND isfinite(quantity * price)), 0), 2) AS lost_revenue
FROM (
    SELECT *, window_start + INTERVAL 1 MINUTE <= progress - to_seconds(delay_seconds) AS is_lost
    FROM (SELECT unnest([0, 10, 30, 60, 120, 300, 900]) AS delay_seconds)
    LEFT JOIN $ten_second_batches ON true
)
GROUP BY ALL
