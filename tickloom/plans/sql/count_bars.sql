-- 60-row bars of each distinct series, full bars only, 390 bars per session.
WITH s AS (SELECT DISTINCT ON (symbol, idx) * FROM series_points)
SELECT symbol, (idx // 60)::BIGINT AS bar_idx, (idx // 60 // 390)::BIGINT AS day,
       first(price ORDER BY idx) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY idx) AS close, sum(volume) AS volume
FROM s GROUP BY symbol, idx // 60 HAVING count(*) = 60
