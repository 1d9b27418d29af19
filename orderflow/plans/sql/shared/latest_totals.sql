SELECT user_name, window_start, window_end, order_count, revenue
FROM order_metrics
QUALIFY row_number() OVER (PARTITION BY user_name ORDER BY window_start DESC, id DESC) = 1
