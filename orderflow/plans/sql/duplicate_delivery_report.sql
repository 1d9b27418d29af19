SELECT order_id, count(*) AS copies, count(DISTINCT (user_name, item, quantity, price)) AS versions,
       min(event_time) AS first_time, max(event_time) AS last_time,
       CASE WHEN versions > 1 THEN 'conflicting'
            WHEN first_time < last_time THEN 'restamped'
            ELSE 'identical' END AS finding
FROM order_archive
GROUP BY order_id
HAVING copies > 1
