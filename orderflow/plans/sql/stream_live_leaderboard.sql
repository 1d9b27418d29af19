WITH named AS (
    SELECT *, dense_rank() OVER (ORDER BY batch_start) AS batch_no
    FROM $half_hour_batches
    WHERE user_name IS NOT NULL
), totals AS (
    SELECT b.batch_start, b.batch_no, user_name, count(*) AS order_count,
           round(coalesce(sum(quantity * price) FILTER (isfinite(quantity * price)), 0), 2) AS revenue
    FROM (SELECT DISTINCT batch_start, batch_no FROM named) b JOIN named o ON o.batch_no <= b.batch_no
    GROUP BY ALL
), lists AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY batch_no ORDER BY revenue DESC, user_name) AS INTEGER) AS place
    FROM totals
    QUALIFY place <= 100
)
SELECT l.batch_start, l.place, l.user_name, l.order_count, l.revenue, earlier.place AS previous_place
FROM lists l LEFT JOIN lists earlier ON earlier.user_name = l.user_name AND earlier.batch_no = l.batch_no - 1
