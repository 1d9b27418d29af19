SELECT *, window_start + INTERVAL 1 MINUTE AS window_end,
       coalesce(length(user_name) <= 100 AND abs(revenue) < 1e8, false) AS fits
FROM (
    SELECT time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start, user_name,
           count(*) AS order_count, round(sum(quantity * price), 2) AS revenue
    FROM order_archive
    GROUP BY ALL
)
