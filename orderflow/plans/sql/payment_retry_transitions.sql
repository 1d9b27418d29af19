WITH attempts AS (
    SELECT * FROM payment_archive
    WHERE order_id IS NOT NULL AND status IN ('success', 'failed', 'pending')
    QUALIFY row_number() OVER (PARTITION BY order_id, payment_id ORDER BY event_time, status) = 1
), steps AS (
    SELECT status AS from_status, lead(status, 1, 'end') OVER tries AS to_status,
           (epoch_us(lead(event_time) OVER tries) - epoch_us(event_time)) / 1e6 AS wait
    FROM attempts
    WINDOW tries AS (PARTITION BY order_id ORDER BY event_time, payment_id)
)
SELECT from_status, to_status, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS transition_share,
       avg(wait) AS mean_wait_seconds
FROM steps
GROUP BY from_status, to_status
