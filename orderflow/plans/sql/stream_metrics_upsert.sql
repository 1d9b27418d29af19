SELECT window_start, user_name, count(*) AS order_count, round(sum(quantity * price), 2) AS revenue,
       count(DISTINCT batch_start) AS revisions, max(batch_start) AS last_batch
FROM $half_hour_batches
WHERE user_name IS NOT NULL
GROUP BY ALL
