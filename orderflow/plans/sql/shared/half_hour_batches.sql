-- Orders with their batch, and the newest event time of all earlier batches.
SELECT *, time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start,
       max(event_time) OVER (
           ORDER BY batch_start RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING
       ) AS progress
FROM (SELECT *, time_bucket(INTERVAL 30 MINUTE, arrived_at) AS batch_start FROM $decoded_orders)
