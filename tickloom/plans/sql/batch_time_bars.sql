-- 15-second bars on record time, open/close by (timestamp, partition, offset).
WITH r AS (
    SELECT DISTINCT ON (topic, "partition", "offset") * FROM tick_records
), j AS (
    SELECT *, CASE WHEN json_valid(decode(value)) AND json_type(decode(value)::JSON) = 'OBJECT'
                   THEN decode(value)::JSON END AS j
    FROM r
), t AS (
    SELECT decode(key) AS symbol, "timestamp", "partition", "offset",
           CASE WHEN json_type(j, '$.p') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN (j ->> '$.p')::DOUBLE END AS price,
           CASE WHEN json_type(j, '$.v') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN (j ->> '$.v')::DOUBLE END AS volume,
           make_timestamp((floor(epoch_us("timestamp") / 15000000) * 15000000)::BIGINT) AS ws
    FROM j
)
SELECT symbol,
       {'start': ws, 'end': ws + INTERVAL 15 SECOND} AS window,
       first(price ORDER BY "timestamp", "partition", "offset") AS open,
       max(price) AS high,
       min(price) AS low,
       last(price ORDER BY "timestamp", "partition", "offset") AS close,
       sum(volume) AS volume
FROM t
GROUP BY symbol, ws
