WITH placed AS (
    SELECT *, arrived_at < TIMESTAMPTZ '2025-04-14 12:00:20+00' AS is_early FROM $decoded_orders
), paid AS (
    SELECT *, arrived_at < TIMESTAMPTZ '2025-04-14 12:00:20+00' AS is_early FROM $decoded_payments
), progress AS (
    SELECT CASE WHEN count(newest) = 2 THEN min(newest) - INTERVAL 2 MINUTE ELSE '-infinity' END AS mark
    FROM (
        SELECT max(event_time) AS newest FROM placed WHERE is_early
        UNION ALL
        SELECT max(event_time) FROM paid WHERE is_early
    )
)
SELECT CASE WHEN o.is_early AND p.is_early THEN 1 ELSE 2 END AS run_no, o.order_id, o.user_name,
       date_trunc('millisecond', o.event_time) AS order_time, p.payment_id, p.status AS payment_status
FROM placed o JOIN paid p
  ON p.order_id = o.order_id
 AND p.event_time BETWEEN o.event_time AND o.event_time + INTERVAL 3 MINUTE
WHERE (o.is_early OR o.event_time > (SELECT mark FROM progress))
  AND (p.is_early OR p.event_time > (SELECT mark FROM progress))
