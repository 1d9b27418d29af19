WITH charges AS (
    SELECT order_id, user_name, event_time, quantity * price AS due
    FROM order_archive
    WHERE user_name IS NOT NULL AND isfinite(due)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_time, user_name, due DESC) = 1
), credits AS (
    SELECT * FROM payment_archive
    WHERE status = 'success' AND isfinite(amount)
    QUALIFY row_number() OVER (PARTITION BY order_id, payment_id ORDER BY event_time, amount DESC) = 1
), entries AS (
    SELECT user_name, event_time, due, 0 AS paid FROM charges
    UNION ALL
    SELECT user_name, credits.event_time, 0, amount FROM credits JOIN charges USING (order_id)
)
SELECT user_name, CAST(timezone('UTC', event_time) AS DATE) AS ledger_date,
       round(sum(due), 2) AS charged, round(sum(paid), 2) AS collected,
       round(sum(sum(due - paid)) OVER (PARTITION BY user_name ORDER BY ledger_date), 2) AS balance
FROM entries
GROUP BY user_name, ledger_date
