WITH recomputed AS (
    SELECT * REPLACE (CAST(revenue AS DECIMAL(10, 2)) AS revenue) FROM $archive_totals WHERE fits
)
SELECT window_start, user_name,
       coalesce(r.order_count, t.order_count) AS order_count, coalesce(r.revenue, t.revenue) AS revenue,
       CASE WHEN t.id IS NULL THEN 'inserted'
            WHEN r.order_count IS NULL THEN 'kept'
            WHEN r.order_count = t.order_count AND r.revenue = t.revenue THEN 'unchanged'
            ELSE 'updated' END AS merge_action
FROM recomputed r FULL JOIN $current_totals t USING (window_start, user_name)
