-- Follows each topic's queue from batch to batch.
WITH RECURSIVE batches AS MATERIALIZED (
    SELECT topic, batch, count(*) AS arrivals, row_number() OVER (PARTITION BY topic ORDER BY batch) AS step
    FROM (SELECT topic, epoch_ms(time_bucket(INTERVAL 10 SECOND, arrived_at)) // 10000 AS batch FROM $records)
    GROUP BY topic, batch
), limits AS (
    SELECT topic, headroom, min(batch) - 1 AS batch,
           CAST(ceil(headroom * sum(arrivals) / (max(batch) - min(batch) + 1)) AS BIGINT) AS batch_limit
    FROM batches, (SELECT unnest([1, 2, 4, 8, 16]) AS headroom)
    GROUP BY topic, headroom
), queue AS (
    SELECT topic, headroom, batch_limit, batch, 0::BIGINT AS step, 0::BIGINT AS arrivals, 0::BIGINT AS backlog
    FROM limits
    UNION ALL
    SELECT q.topic, q.headroom, q.batch_limit, b.batch, b.step, b.arrivals,
           greatest(greatest(q.backlog - q.batch_limit * (b.batch - q.batch - 1), 0) + b.arrivals - q.batch_limit, 0)
    FROM queue q JOIN batches b ON b.topic = q.topic AND b.step = q.step + 1
)
SELECT topic, headroom, batch_limit, CAST(sum(least(arrivals, backlog)) AS BIGINT) AS delayed_records,
       max(backlog) AS peak_backlog, 10 * ceil(max(backlog) / batch_limit) AS longest_delay_seconds
FROM queue
GROUP BY topic, headroom, batch_limit
