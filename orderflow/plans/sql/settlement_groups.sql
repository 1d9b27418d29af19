WITH RECURSIVE covers AS (
    SELECT DISTINCT order_id, payment_id FROM payment_archive WHERE order_id <> '' AND payment_id <> ''
), links AS (
    SELECT DISTINCT a.order_id, b.order_id AS other
    FROM covers a JOIN covers b ON a.payment_id = b.payment_id AND a.order_id <> b.order_id
), reach AS (
    SELECT order_id, other FROM links
    UNION
    SELECT reach.order_id, links.other FROM reach JOIN links ON links.order_id = reach.other
), members AS (
    SELECT order_id, min(other) AS group_id FROM reach GROUP BY order_id
), sizes AS (
    SELECT group_id, count(DISTINCT order_id) AS group_orders, count(DISTINCT payment_id) AS group_payments
    FROM members JOIN covers USING (order_id)
    GROUP BY group_id
)
SELECT order_id, group_id, group_orders, group_payments FROM members JOIN sizes USING (group_id)
