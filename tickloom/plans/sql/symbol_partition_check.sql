-- Keys whose distinct records lie in two or more partitions.
WITH r AS (
    SELECT DISTINCT ON (topic, "partition", "offset") * FROM tick_records WHERE key IS NOT NULL
)
SELECT decode(key) AS symbol,
       list(DISTINCT "partition" ORDER BY "partition") AS partitions,
       count(*) AS records
FROM r
GROUP BY key
HAVING count(DISTINCT "partition") >= 2
