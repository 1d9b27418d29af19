WITH events AS (
    SELECT *, count(reason) OVER (PARTITION BY producer_id ORDER BY created_at, outbox_id) AS faults
    FROM $checked_outbox
)
SELECT producer_id,
       count(*) FILTER (faults = 0 AND kind = 'order') AS orders_published,
       count(*) FILTER (faults = 0 AND kind = 'payment') AS payments_published,
       min(outbox_id) FILTER (faults = 1 AND reason IS NOT NULL) AS stopped_at_id,
       count(*) FILTER (faults > 0) AS withheld
FROM events
GROUP BY producer_id
