SELECT window_start, window_end, user_name, order_count, revenue, fits AS is_stored
FROM $topic_totals
