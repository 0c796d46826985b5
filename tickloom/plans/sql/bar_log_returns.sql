-- Close-to-close log return against the bar of the window 15 s earlier.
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
    SELECT *, (floor(epoch_us("timestamp") / 15000000) * 15000000)::BIGINT AS ws FROM ticks
), b AS (
    SELECT symbol, ws, last(price ORDER BY "timestamp", "partition", "offset") AS close
    FROM t WHERE symbol IS NOT NULL GROUP BY symbol, ws
)
SELECT c.symbol, timezone('UTC', make_timestamp(c.ws)) AS window_start, c.close,
       CASE WHEN c.close > 0 AND p.close > 0 THEN ln(c.close / p.close) END AS log_return
FROM b c LEFT JOIN b p ON p.symbol = c.symbol AND p.ws = c.ws - 15000000
