-- Offset range, distinct offsets, missing offsets and re-read copies per topic partition.
WITH a AS (
    SELECT topic, "partition", "offset" FROM tick_records
    UNION ALL
    SELECT topic, "partition", "offset" FROM replay_records
)
SELECT topic, "partition",
       min("offset") AS first_offset,
       max("offset") AS last_offset,
       count(DISTINCT "offset") AS records,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
       count(*) - count(DISTINCT "offset") AS repeated
FROM a
GROUP BY topic, "partition"
