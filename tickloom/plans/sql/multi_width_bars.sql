-- Bars of 15 s, 1 min, 1 h and 1 day in one table.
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
), w AS (
    SELECT width_seconds::BIGINT AS width_seconds FROM (VALUES (15), (60), (3600), (86400)) v(width_seconds)
), t AS (
    SELECT w.width_seconds, ticks.*,
           (floor(epoch_us("timestamp") / (w.width_seconds * 1000000)) * w.width_seconds * 1000000)::BIGINT AS ws
    FROM ticks CROSS JOIN w
)
SELECT width_seconds::INTEGER AS width_seconds, symbol,
       timezone('UTC', make_timestamp(ws)) AS window_start,
       timezone('UTC', make_timestamp(ws + width_seconds * 1000000)) AS window_end,
       first(price ORDER BY "timestamp", "partition", "offset") AS open,
       max(price) AS high,
       min(price) AS low,
       last(price ORDER BY "timestamp", "partition", "offset") AS close,
       sum(volume) AS volume
FROM t GROUP BY width_seconds, symbol, ws
