-- Frames and ticks per UTC hour and outcome.
WITH f AS (
    SELECT frame_id, received_at,
           CASE WHEN json_valid(value) AND json_type(value::JSON) = 'OBJECT' THEN value::JSON END AS j
    FROM feed_frames
), r AS (
    SELECT received_at, CASE
        WHEN j IS NULL THEN 'malformed'
        WHEN coalesce(json_type(j, '$.type'), '') <> 'VARCHAR' OR j ->> '$.type' <> 'trade' THEN 'not_trade'
        WHEN coalesce(json_type(j, '$.data'), '') <> 'ARRAY' THEN 'no_data'
        WHEN len(list_filter(json_extract(j, '$.data[*]'), lambda e: json_type(e) = 'OBJECT')) = 0 THEN 'empty'
        ELSE 'ok'
    END AS outcome,
    CASE WHEN json_type(j, '$.data') = 'ARRAY' THEN len(list_filter(json_extract(j, '$.data[*]'), lambda e: json_type(e) = 'OBJECT')) ELSE 0 END AS n
    FROM f
)
SELECT timezone('UTC', make_timestamp((floor(epoch_us(received_at) / 3600000000) * 3600000000)::BIGINT)) AS hour_start,
       outcome, count(*) AS frames, sum(CASE WHEN outcome = 'ok' THEN n ELSE 0 END)::BIGINT AS ticks
FROM r GROUP BY 1, 2
