-- 15-second bars on exchange trade time (epoch ms), open/close by (trade time, partition, offset).
WITH r AS (
    SELECT DISTINCT ON (topic, "partition", "offset") * FROM tick_records
), j AS (
    SELECT *, CASE WHEN json_valid(decode(value)) AND json_type(decode(value)::JSON) = 'OBJECT'
                   THEN decode(value)::JSON END AS j
    FROM r
), ticks AS (
    SELECT "partition", "offset", decode(key) AS symbol,
           CASE WHEN json_type(j, '$.p') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN (j ->> '$.p')::DOUBLE END AS price,
           CASE WHEN json_type(j, '$.v') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN (j ->> '$.v')::DOUBLE END AS volume,
           CASE WHEN json_type(j, '$.t') IN ('UBIGINT', 'BIGINT') THEN (j ->> '$.t')::BIGINT END AS unix_timestamp,
           CASE WHEN json_type(j, '$.s') = 'VARCHAR' THEN j ->> '$.s' END AS ticker,
           "timestamp"
    FROM j
), t AS (
    SELECT *, (floor(unix_timestamp / 15000) * 15000)::BIGINT AS ws FROM ticks WHERE unix_timestamp IS NOT NULL
)
SELECT symbol,
       {'start': timezone('UTC', make_timestamp(ws * 1000)), 'end': timezone('UTC', make_timestamp((ws + 15000) * 1000))} AS window,
       first(price ORDER BY unix_timestamp, "partition", "offset") AS open,
       max(price) AS high,
       min(price) AS low,
       last(price ORDER BY unix_timestamp, "partition", "offset") AS close,
       sum(volume) AS volume
FROM t
GROUP BY symbol, ws
