WITH counts AS (
    SELECT time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start, count(*) AS placed FROM order_archive GROUP BY ALL
), calendar AS (
    SELECT unnest(generate_series(min(window_start), max(window_start), INTERVAL 1 MINUTE)) AS window_start
    FROM counts
), series AS (
    SELECT window_start, coalesce(placed, 0) AS order_count,
           CASE WHEN count(*) OVER hour_before = 60
                THEN CAST(coalesce(sum(placed) OVER hour_before, 0) AS BIGINT) END AS previous_hour_orders
    FROM calendar LEFT JOIN counts USING (window_start)
    WINDOW hour_before AS (ORDER BY window_start ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING)
)
SELECT *, CASE WHEN order_count >= 10 AND order_count * 12 > previous_hour_orders THEN 'burst'
               WHEN order_count = 0 AND previous_hour_orders >= 120 THEN 'silence' END AS alert
FROM series
