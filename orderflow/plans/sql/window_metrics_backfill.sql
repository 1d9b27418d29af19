SELECT window_start, window_end, user_name, order_count, revenue FROM $archive_totals
