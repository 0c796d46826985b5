-- Windows spanned, empty windows and the longest empty run per symbol and UTC day.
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
    SELECT DISTINCT symbol, CAST(timezone('UTC', "timestamp") AS DATE) AS day,
           floor(epoch_us("timestamp") / 15000000)::BIGINT AS w
    FROM ticks WHERE symbol IS NOT NULL
), g AS (
    SELECT *, w - lag(w) OVER (PARTITION BY symbol, day ORDER BY w) - 1 AS gap FROM w
)
SELECT symbol, day,
       max(w) - min(w) + 1 AS windows,
       max(w) - min(w) + 1 - count(*) AS quiet,
       coalesce(max(gap), 0) AS longest_quiet
FROM g GROUP BY symbol, day
