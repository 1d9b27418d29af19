WITH pauses AS (
    SELECT *, event_time > lag(event_time) OVER by_user + INTERVAL 5 MINUTE AS starts_visit
    FROM $decoded_orders
    WHERE user_name IS NOT NULL
    WINDOW by_user AS (PARTITION BY user_name ORDER BY event_time)
), visits AS (
    SELECT *, count(*) FILTER (starts_visit) OVER (PARTITION BY user_name ORDER BY event_time) AS visit
    FROM pauses
)
SELECT user_name, min(event_time) AS first_order_at, max(event_time) AS last_order_at, count(*) AS order_count,
       round(coalesce(sum(quantity * price) FILTER (isfinite(quantity * price)), 0), 2) AS revenue
FROM visits
GROUP BY user_name, visit
