-- Groups of distinct records with equal partition, key and value.
WITH r AS (
    SELECT DISTINCT ON (topic, "partition", "offset") * FROM tick_records
)
SELECT "partition",
       min("offset") AS first_offset,
       count(*) - 1 AS copies,
       floor((epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) / 1000)::BIGINT AS span_ms
FROM r
GROUP BY "partition", key, value
HAVING count(*) >= 2
