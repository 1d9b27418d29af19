SELECT partition_id, record_offset, order_id, item, price, list_price,
       CASE WHEN list_price IS NULL THEN 'unknown_item'
            WHEN price IS NULL OR NOT isfinite(price) THEN 'no_price'
            WHEN price < list_price - 0.005 THEN 'below_list'
            WHEN price > list_price + 0.005 THEN 'above_list' END AS finding
FROM $decoded_orders LEFT JOIN menu_prices USING (item)
WHERE finding IS NOT NULL
