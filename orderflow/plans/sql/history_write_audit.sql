WITH steps AS (
    SELECT *, lag(order_count) OVER trail AS count_before, lag(revenue) OVER trail AS revenue_before,
           lead(id) OVER trail IS NULL AS is_last
    FROM order_metrics
    WINDOW trail AS (PARTITION BY window_start, user_name ORDER BY id)
)
SELECT CAST(timezone('UTC', window_start) AS DATE) AS window_date,
       count(*) AS revisions,
       count(*) FILTER (is_last) AS totals,
       count(*) FILTER (order_count = count_before AND revenue = revenue_before) AS repeated,
       count(*) FILTER (order_count < count_before) AS regressed,
       CAST(sum(revenue) AS DECIMAL(20, 2)) AS logged_revenue,
       CAST(sum(revenue) FILTER (is_last) AS DECIMAL(20, 2)) AS current_revenue
FROM steps
GROUP BY ALL
