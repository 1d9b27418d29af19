SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, user_name,
       count(*) AS order_count, round(sum(quantity * price), 2) AS revenue
FROM (
    SELECT *, time_bucket(INTERVAL 1 MINUTE, event_time) - to_minutes(unnest(range(5))) AS window_start
    FROM $decoded_orders
)
GROUP BY ALL
