WITH published AS MATERIALIZED (
    SELECT kind, payload, created_at AS event_time FROM $checked_outbox WHERE reason IS NULL
), placed AS (
    SELECT payload ->> 'order_id' AS order_id, payload ->> 'user' AS user_name, event_time,
           CASE WHEN json_type(payload, 'quantity') <> 'DOUBLE'
                THEN TRY_CAST(payload ->> 'quantity' AS INTEGER) END AS quantity,
           CAST(payload ->> 'price' AS DOUBLE) AS price
    FROM published WHERE kind = 'order'
), paid AS (
    SELECT payload ->> 'order_id' AS order_id, event_time FROM published WHERE kind = 'payment'
), totals AS (
    SELECT user_name, time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start,
           count(*) AS order_count, round(sum(quantity * price), 2) AS revenue
    FROM placed GROUP BY ALL
), newest AS (
    SELECT * FROM totals
    WHERE length(user_name) <= 100 AND abs(revenue) < 1e8
    QUALIFY window_start = max(window_start) OVER (PARTITION BY user_name)
), pairs AS (
    SELECT user_name, count(*) AS enriched_rows
    FROM placed o JOIN paid p
      ON p.order_id = o.order_id
     AND p.event_time BETWEEN o.event_time AND o.event_time + INTERVAL 3 MINUTE
    GROUP BY ALL
)
SELECT user_name, window_start, order_count, CAST(revenue AS DECIMAL(10, 2)) AS revenue,
       row_number() OVER (ORDER BY revenue DESC, user_name) AS place,
       coalesce(enriched_rows, 0) AS enriched_rows
FROM newest LEFT JOIN pairs USING (user_name)
