SELECT order_id, event_time, round(quantity * price, 2) AS amount_due,
       CASE WHEN abs(amount_due) < 1e8 THEN CAST(amount_due AS DECIMAL(10, 2)) END AS amount_stored
FROM order_archive
