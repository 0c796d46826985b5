-- Bars of 60 consecutive ticks per symbol, full bars only.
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
), i AS (
    SELECT *, (row_number() OVER (PARTITION BY symbol ORDER BY "timestamp", "partition", "offset") - 1) AS idx
    FROM ticks WHERE symbol IS NOT NULL
)
SELECT symbol, (idx // 60)::BIGINT AS bar_idx,
       first("timestamp" ORDER BY idx) AS start_ts,
       last("timestamp" ORDER BY idx) AS end_ts,
       first(price ORDER BY idx) AS open,
       max(price) AS high,
       min(price) AS low,
       last(price ORDER BY idx) AS close,
       sum(volume) AS volume
FROM i GROUP BY symbol, idx // 60 HAVING count(*) = 60
