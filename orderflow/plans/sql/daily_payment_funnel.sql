WITH outcomes AS (
    SELECT order_id, ordered_at, count(payment_id) > 0 AS was_attempted,
           bool_or(event_time BETWEEN ordered_at AND ordered_at + INTERVAL 3 MINUTE) AS in_time,
           min(event_time) FILTER (status = 'success') AS paid_at,
           min(event_time) FILTER (status = 'failed') AS failed_at
    FROM (SELECT order_id, min(event_time) AS ordered_at FROM order_archive GROUP BY ALL)
    LEFT JOIN payment_archive USING (order_id)
    GROUP BY order_id, ordered_at
)
SELECT CAST(timezone('UTC', ordered_at) AS DATE) AS order_date, count(*) AS order_count,
       count(*) FILTER (was_attempted) AS attempted, count(*) FILTER (in_time) AS attempted_in_time,
       count(paid_at) AS paid, count(*) FILTER (failed_at < paid_at) AS recovered,
       count(paid_at) / count(*) AS paid_rate
FROM outcomes
GROUP BY ALL
