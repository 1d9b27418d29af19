SELECT CASE grouping(order_date, item)
           WHEN 0 THEN 'day_item' WHEN 1 THEN 'day' WHEN 2 THEN 'item' ELSE 'total' END AS grain,
       order_date, item, count(*) AS order_count, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       count(DISTINCT user_name) AS buyers,
       round(coalesce(fsum(quantity * price) FILTER (isfinite(quantity * price)), 0), 2) AS revenue
FROM (SELECT *, CAST(timezone('UTC', event_time) AS DATE) AS order_date FROM order_archive)
GROUP BY CUBE (order_date, item)
HAVING count(*) > 0
