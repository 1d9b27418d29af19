-- The records of both topics, with their values as text where those are UTF-8.
SELECT * REPLACE ('orders' AS topic), try(decode(record_value)) AS payload FROM order_topic
UNION ALL
SELECT * REPLACE ('payments' AS topic), try(decode(record_value)) AS payload FROM payment_topic
