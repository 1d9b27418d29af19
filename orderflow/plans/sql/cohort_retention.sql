WITH weeks AS (
    SELECT user_name, CAST(date_trunc('week', timezone('UTC', event_time)) AS DATE) AS order_week
    FROM order_archive WHERE user_name IS NOT NULL
), members AS (
    SELECT user_name, min(order_week) AS cohort_week, count(*) OVER (PARTITION BY min(order_week)) AS cohort_size
    FROM weeks GROUP BY user_name
)
SELECT cohort_week, CAST((order_week - cohort_week) / 7 AS INTEGER) AS weeks_since,
       count(DISTINCT user_name) AS active_users, cohort_size, active_users / cohort_size AS retention
FROM weeks JOIN members USING (user_name)
GROUP BY cohort_week, weeks_since, cohort_size
