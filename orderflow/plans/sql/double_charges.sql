SELECT order_id, amount, count(DISTINCT payment_id) AS charges,
       first(payment_id ORDER BY event_time, payment_id) AS first_payment_id,
       round(amount * (charges - 1), 2) AS excess
FROM (
    SELECT * REPLACE (round(amount, 2) AS amount)
    FROM payment_archive
    WHERE status = 'success' AND order_id IS NOT NULL AND isfinite(amount) AND amount > 0
)
GROUP BY order_id, amount
HAVING charges > 1
