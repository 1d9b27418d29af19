SELECT *, id = max(id) OVER (PARTITION BY window_start, user_name) AS is_current
FROM order_metrics
WHERE window_start >= TIMESTAMPTZ '2025-02-26 00:00:00+00' AND window_start < TIMESTAMPTZ '2025-02-27 00:00:00+00'
