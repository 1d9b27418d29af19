SELECT order_id AS record_key, * FROM $topic_pairs
