WITH left_out AS (
    SELECT p.payment_id, p.order_id, p.event_time,
           (SELECT min(o.event_time) FROM order_archive o WHERE o.order_id = p.order_id) AS earliest,
           (SELECT max(o.event_time) FROM order_archive o
            WHERE o.order_id = p.order_id AND o.event_time < p.event_time) AS latest
    FROM payment_archive p ANTI JOIN order_archive o
      ON p.order_id = o.order_id
     AND p.event_time BETWEEN o.event_time AND o.event_time + INTERVAL 3 MINUTE
)
SELECT payment_id, order_id, event_time,
       CASE WHEN order_id IS NULL THEN 'no_order_id'
            WHEN earliest IS NULL THEN 'unknown_order'
            WHEN event_time < earliest THEN 'early'
            ELSE 'late' END AS reason,
       CASE WHEN event_time < earliest THEN earliest ELSE latest END AS order_time
FROM left_out
