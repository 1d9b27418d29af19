-- Every broken rule of every payload. An event is an outbox row or a topic record.
WITH payloads AS (
    SELECT 'outbox' AS origin, 0 AS partition_id, outbox_id AS event_id, kind, payload FROM event_outbox
    UNION ALL
    SELECT topic, partition_id, record_offset, rtrim(topic, 's'), payload FROM $records
), documents AS (
    SELECT * EXCLUDE (payload), CASE WHEN json_valid(payload) THEN payload END AS doc FROM payloads
), objects AS (
    SELECT * FROM documents WHERE json_type(doc) = 'OBJECT'
), declared (kind, field_name, field_type) AS (
    VALUES ('order', 'order_id', 'string'), ('order', 'user', 'string'), ('order', 'item', 'string'),
           ('order', 'quantity', 'integer'), ('order', 'price', 'number'),
           ('payment', 'payment_id', 'string'), ('payment', 'order_id', 'string'),
           ('payment', 'amount', 'number'), ('payment', 'status', 'string')
), fields AS (
    SELECT *, json_type(doc, field_name) AS found, doc ->> field_name AS content,
           TRY_CAST(doc ->> field_name AS DOUBLE) AS figure
    FROM objects JOIN declared USING (kind)
), findings AS (
    SELECT origin, partition_id, event_id, kind, '' AS field_name,
           CASE WHEN kind NOT IN ('order', 'payment') THEN 'kind'
                WHEN doc IS NULL THEN 'json'
                WHEN json_type(doc) <> 'OBJECT' THEN 'object' END AS rule_name
    FROM documents
    UNION ALL
    SELECT origin, partition_id, event_id, kind, field_name, 'extra'
    FROM (SELECT *, unnest(json_keys(doc)) AS field_name FROM objects)
    ANTI JOIN declared USING (kind, field_name)
    UNION ALL
    SELECT origin, partition_id, event_id, kind, field_name,
           CASE WHEN found IS NULL THEN 'required'
                WHEN field_type = 'string' AND found <> 'VARCHAR' THEN 'type'
                WHEN field_type <> 'string' AND found NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'type'
                WHEN field_type = 'integer' AND figure <> floor(figure) THEN 'type'
                WHEN field_name IN ('user', 'item') AND content = '' THEN 'min_length'
                WHEN field_name = 'quantity' AND figure < 1 THEN 'minimum'
                WHEN field_name IN ('price', 'amount') AND figure < 0 THEN 'minimum'
                WHEN field_name = 'status' AND content NOT IN ('success', 'failed', 'pending') THEN 'enum' END
    FROM fields
)
SELECT * FROM findings WHERE rule_name IS NOT NULL
