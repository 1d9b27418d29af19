SELECT batch_start, window_start, user_name,
       CAST(sum(count(*)) OVER so_far AS BIGINT) AS order_count,
       round(sum(sum(quantity * price)) OVER so_far, 2) AS revenue,
       count(*) OVER (PARTITION BY batch_start) AS batch_rows
FROM $ten_second_batches
WHERE progress IS NULL OR window_start + INTERVAL 1 MINUTE > progress - INTERVAL 30 SECOND
GROUP BY batch_start, window_start, user_name
WINDOW so_far AS (PARTITION BY window_start, user_name ORDER BY batch_start)
