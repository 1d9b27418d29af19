WITH recomputed AS (
    SELECT time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start, user_name, count(*) AS archive_count,
           round(coalesce(sum(quantity * price) FILTER (isfinite(quantity * price)), 0), 2) AS archive_revenue
    FROM order_archive
    GROUP BY ALL
)
SELECT window_start, user_name,
       CASE WHEN id IS NULL THEN 'missing' WHEN archive_count IS NULL THEN 'unexpected' ELSE 'differs' END AS finding,
       order_count AS stored_count, revenue AS stored_revenue, archive_count, archive_revenue
FROM recomputed FULL JOIN $current_totals USING (window_start, user_name)
WHERE user_name IS NOT NULL
  AND window_start BETWEEN (SELECT min(window_start) FROM recomputed) AND (SELECT max(window_start) FROM recomputed)
  AND window_start >= (SELECT min(window_start) FROM order_metrics)
  AND window_start <= (SELECT max(window_start) FROM order_metrics)
  AND (order_count IS DISTINCT FROM archive_count OR abs(revenue - archive_revenue) > 0.005)
