WITH minutes AS (
    SELECT user_name, count(*) AS placed FROM order_archive GROUP BY user_name, time_bucket(INTERVAL 1 MINUTE, event_time)
), users AS (
    SELECT user_name, CAST(sum(placed) AS BIGINT) AS order_count, max(placed) AS peak_minute_orders
    FROM minutes GROUP BY ALL
)
SELECT *, row_number() OVER ranking AS place,
       sum(order_count) OVER ranking / sum(order_count) OVER () AS cumulative_share
FROM users
WINDOW ranking AS (ORDER BY order_count DESC, user_name NULLS FIRST)
