SELECT window_minutes, time_bucket(to_minutes(window_minutes), event_time) AS window_start,
       time_bucket(to_minutes(window_minutes), event_time) + to_minutes(window_minutes) AS window_end,
       user_name, count(*) AS order_count, round(sum(quantity * price), 2) AS revenue
FROM (SELECT *, unnest([1, 5]) AS window_minutes FROM $decoded_orders)
GROUP BY ALL
