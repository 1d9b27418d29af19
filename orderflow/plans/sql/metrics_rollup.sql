SELECT grain, timezone('UTC', date_trunc(grain, timezone('UTC', window_start))) AS period_start,
       CAST(sum(order_count) AS BIGINT) AS order_count, CAST(sum(revenue) AS DECIMAL(20, 2)) AS revenue,
       count(DISTINCT user_name) AS active_users
FROM (SELECT *, unnest(['hour', 'day', 'week']) AS grain FROM $current_totals)
GROUP BY ALL
