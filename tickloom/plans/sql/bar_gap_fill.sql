-- 15-second bars on a grid per symbol and UTC day, empty windows filled from the last close.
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
    SELECT *, floor(epoch_us("timestamp") / 15000000)::BIGINT AS w FROM ticks WHERE symbol IS NOT NULL
), b AS (
    SELECT symbol, w, CAST(timezone('UTC', make_timestamp(w * 15000000)) AS DATE) AS day,
           first(price ORDER BY "timestamp", "partition", "offset") AS open, max(price) AS high, min(price) AS low,
           last(price ORDER BY "timestamp", "partition", "offset") AS close, sum(volume) AS volume
    FROM t GROUP BY symbol, w
), g AS (
    SELECT symbol, day, unnest(generate_series(min(w), max(w))) AS w FROM b GROUP BY symbol, day
), filled_grid AS (
    SELECT g.symbol, g.w, b.open, b.high, b.low, b.close, b.volume,
           b.symbol IS NULL AS filled,
           last_value(b.close IGNORE NULLS) OVER (PARTITION BY g.symbol, g.day ORDER BY g.w
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_close
    FROM g LEFT JOIN b ON b.symbol = g.symbol AND b.w = g.w
)
SELECT symbol,
       {'start': timezone('UTC', make_timestamp(w * 15000000)), 'end': timezone('UTC', make_timestamp((w + 1) * 15000000))} AS window,
       CASE WHEN filled THEN last_close ELSE open END AS open,
       CASE WHEN filled THEN last_close ELSE high END AS high,
       CASE WHEN filled THEN last_close ELSE low END AS low,
       CASE WHEN filled THEN last_close ELSE close END AS close,
       CASE WHEN filled THEN 0.0 ELSE volume END AS volume,
       filled
FROM filled_grid
