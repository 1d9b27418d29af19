WITH placed AS (
    SELECT *, time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start,
           CASE WHEN arrived_at < TIMESTAMPTZ '2025-04-14 12:00:20+00' THEN 1 ELSE 2 END AS run_no
    FROM $decoded_orders
), accepted AS (
    SELECT * FROM placed
    WHERE run_no = 1 OR coalesce(
        window_start + INTERVAL 90 SECOND > (SELECT max(event_time) FROM placed WHERE run_no = 1), true
    )
)
SELECT run_no, window_start, user_name,
       CAST(sum(count(*)) OVER so_far AS BIGINT) AS order_count,
       round(sum(sum(quantity * price)) OVER so_far, 2) AS revenue
FROM accepted
GROUP BY run_no, window_start, user_name
WINDOW so_far AS (PARTITION BY window_start, user_name ORDER BY run_no)
