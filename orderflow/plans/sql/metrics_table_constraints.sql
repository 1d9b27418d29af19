SELECT * FROM (
    SELECT window_start, user_name,
           unnest([
               CASE WHEN user_name IS NULL THEN 'user_null' END,
               CASE WHEN length(user_name) > 100 THEN 'user_too_long' END,
               CASE WHEN revenue IS NULL THEN 'revenue_null' END,
               CASE WHEN NOT isfinite(revenue) OR abs(revenue) >= 1e8 THEN 'revenue_range' END
           ]) AS rule_name,
           order_count
    FROM $archive_totals
)
WHERE rule_name IS NOT NULL
