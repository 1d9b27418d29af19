SELECT * FROM $current_totals
