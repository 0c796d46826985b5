-- Records more than 15 s behind the greatest earlier time of their partition.
WITH r AS (
    SELECT DISTINCT ON (topic, "partition", "offset") * FROM tick_records
), p AS (
    SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
    FROM r
)
SELECT "partition", "offset", decode(key) AS symbol, "timestamp", prior_max,
       floor((epoch_us(prior_max) - epoch_us("timestamp")) / 1000)::BIGINT AS lag_ms
FROM p
WHERE epoch_us(prior_max) - epoch_us("timestamp") > 15000000
