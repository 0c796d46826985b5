-- Records with at least one unusable payload field, naming them in the order s, p, t, v.
WITH r AS (
    SELECT DISTINCT ON (topic, "partition", "offset") * FROM tick_records
), j AS (
    SELECT *, CASE WHEN json_valid(decode(value)) AND json_type(decode(value)::JSON) = 'OBJECT'
                   THEN decode(value)::JSON END AS j
    FROM r
), m AS (
    SELECT "partition", "offset", decode(key) AS key, decode(value) AS value,
           list_filter([
               CASE WHEN coalesce(json_type(j, '$.s'), '') <> 'VARCHAR' THEN 's' END,
               CASE WHEN coalesce(json_type(j, '$.p'), '') NOT IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN 'p' END,
               CASE WHEN coalesce(json_type(j, '$.t'), '') NOT IN ('UBIGINT', 'BIGINT') THEN 't' END,
               CASE WHEN coalesce(json_type(j, '$.v'), '') NOT IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN 'v' END
           ], lambda x: x IS NOT NULL) AS missing
    FROM j
)
SELECT * FROM m WHERE len(missing) > 0
