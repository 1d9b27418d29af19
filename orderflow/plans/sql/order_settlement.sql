WITH due AS (
    SELECT order_id, min(event_time) AS ordered_at,
           round(max(quantity * price) FILTER (isfinite(quantity * price)), 2) AS amount_due
    FROM order_archive GROUP BY ALL
), attempts AS (
    SELECT order_id, payment_id, max(amount) AS amount
    FROM payment_archive WHERE status = 'success' AND isfinite(amount) GROUP BY ALL
), paid AS (
    SELECT order_id, round(sum(amount), 2) AS collected FROM attempts GROUP BY ALL
)
SELECT order_id, ordered_at, amount_due, coalesce(collected, 0) AS amount_paid,
       CASE WHEN amount_due IS NULL THEN 'unpriced'
            WHEN collected IS NULL THEN 'unpaid'
            WHEN collected = amount_due THEN 'settled'
            WHEN collected < amount_due THEN 'underpaid'
            ELSE 'overpaid' END AS outcome
FROM due LEFT JOIN paid USING (order_id)
