WITH totals AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start, item, count(*) AS order_count,
           round(coalesce(sum(quantity * price) FILTER (isfinite(quantity * price)), 0), 2) AS revenue
    FROM $decoded_orders
    WHERE item IS NOT NULL
    GROUP BY ALL
)
SELECT window_start,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY order_count DESC, item) AS INTEGER) AS place,
       item, order_count, revenue
FROM totals
QUALIFY place <= 5
