-- Records with their JSON document, for which single quotes may stand in for double ones.
SELECT *,
       CASE WHEN json_valid(payload) THEN payload
            WHEN json_valid(replace(payload, '''', '"')) THEN replace(payload, '''', '"') END AS doc
FROM $records
