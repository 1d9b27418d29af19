SELECT *, count(*) OVER (PARTITION BY window_start, user_name) AS revisions
FROM order_metrics
QUALIFY id = max(id) OVER (PARTITION BY window_start, user_name)
