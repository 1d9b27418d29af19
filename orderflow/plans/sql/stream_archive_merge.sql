SELECT *, false AS is_new FROM order_archive
UNION ALL
SELECT *, true FROM (
    SELECT order_id, user_name, item, quantity, price, event_time FROM $decoded_orders
    EXCEPT
    SELECT * FROM order_archive
)
