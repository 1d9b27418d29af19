SELECT o.order_id, o.user_name, o.item, o.quantity, o.price, p.payment_id, p.amount,
       p.status AS payment_status, o.event_time AS order_time
FROM order_archive o JOIN payment_archive p
  ON p.order_id = o.order_id
 AND p.event_time BETWEEN o.event_time AND o.event_time + INTERVAL 3 MINUTE
