SELECT time_bucket(INTERVAL 1 MINUTE, order_time) AS window_start, payment_status, count(*) AS pair_count,
       round(coalesce(sum(amount) FILTER (isfinite(amount)), 0), 2) AS total_amount
FROM $topic_pairs
GROUP BY ALL
