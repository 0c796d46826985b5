-- Frames that yield no tick, with the first reason that applies.
WITH f AS (
    SELECT frame_id, received_at,
           CASE WHEN json_valid(value) AND json_type(value::JSON) = 'OBJECT' THEN value::JSON END AS j
    FROM feed_frames
), r AS (
    SELECT frame_id, received_at, CASE
        WHEN j IS NULL THEN 'malformed'
        WHEN coalesce(json_type(j, '$.type'), '') <> 'VARCHAR' OR j ->> '$.type' <> 'trade' THEN 'not_trade'
        WHEN coalesce(json_type(j, '$.data'), '') <> 'ARRAY' THEN 'no_data'
        WHEN len(list_filter(json_extract(j, '$.data[*]'), lambda e: json_type(e) = 'OBJECT')) = 0 THEN 'empty'
    END AS reason
    FROM f
)
SELECT * FROM r WHERE reason IS NOT NULL
