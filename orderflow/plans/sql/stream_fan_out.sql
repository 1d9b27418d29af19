WITH emitted AS (
    SELECT batch_start, sum(count(*)) OVER (PARTITION BY window_start, user_name ORDER BY batch_start) AS so_far
    FROM $half_hour_batches
    GROUP BY batch_start, window_start, user_name
)
SELECT batch_start, unnest(['console', 'history']) AS sink_name,
       count(*) AS rows_written, CAST(sum(so_far) AS BIGINT) AS orders_covered
FROM emitted
GROUP BY batch_start
