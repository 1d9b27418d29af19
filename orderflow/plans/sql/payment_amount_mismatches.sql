SELECT DISTINCT order_id, payment_id, round(quantity * price, 2) AS amount_due, round(amount, 2) AS amount_charged,
       round(amount_charged - amount_due, 2) AS difference
FROM $archive_pairs
WHERE isfinite(amount_due) AND isfinite(amount_charged) AND amount_due <> amount_charged
