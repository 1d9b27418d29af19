SELECT *, row_number() OVER (ORDER BY revenue DESC, user_name) AS place
FROM $latest_totals
ORDER BY place
