WITH matches AS (
    SELECT bound_seconds, o.order_no, count(p.order_id) AS pairs
    FROM (SELECT unnest([10, 30, 60, 180, 300, 900, 3600, 86400]) AS bound_seconds)
    LEFT JOIN (SELECT *, row_number() OVER () AS order_no FROM order_archive) o ON true
    LEFT JOIN payment_archive p
      ON p.order_id = o.order_id
     AND p.event_time BETWEEN o.event_time AND o.event_time + to_seconds(bound_seconds)
    GROUP BY ALL
)
SELECT bound_seconds, CAST(sum(pairs) AS BIGINT) AS pair_count,
       count(order_no) FILTER (pairs > 0) AS matched_orders, count(order_no) FILTER (pairs = 0) AS unmatched_orders
FROM matches
GROUP BY ALL
