WITH written AS (
    SELECT *, CAST(timezone('UTC', written_at) AS DATE) AS written_on FROM order_metrics
), standings AS (
    SELECT as_of_date, user_name, window_start, revenue
    FROM (SELECT DISTINCT written_on AS as_of_date FROM written) JOIN written ON written_on <= as_of_date
    QUALIFY row_number() OVER (PARTITION BY as_of_date, user_name ORDER BY window_start DESC, id DESC) = 1
)
SELECT as_of_date,
       CAST(row_number() OVER (PARTITION BY as_of_date ORDER BY revenue DESC, user_name) AS INTEGER) AS place,
       user_name, window_start, revenue
FROM standings
QUALIFY place <= 10
