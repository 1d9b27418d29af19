SELECT id, window_start, order_count, revenue, row_number() OVER trail AS revision_no,
       CAST(revenue - coalesce(lag(revenue) OVER trail, 0) AS DECIMAL(11, 2)) AS revenue_change
FROM order_metrics
WHERE user_name = 'canteen-orvulo'
WINDOW trail AS (PARTITION BY window_start ORDER BY id)
