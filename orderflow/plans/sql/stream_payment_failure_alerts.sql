SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, count(*) AS payment_count,
       count(*) FILTER (status = 'failed') AS failed_count, failed_count / payment_count AS failure_rate
FROM (
    SELECT *, time_bucket(INTERVAL 1 MINUTE, event_time) - to_minutes(unnest(range(5))) AS window_start
    FROM $decoded_payments
)
GROUP BY window_start
HAVING payment_count >= 10 AND failed_count * 5 > payment_count
