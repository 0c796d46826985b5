-- Prices from row n // 2 on rescaled so that row takes the level 100.
WITH s AS (SELECT DISTINCT ON (symbol, idx) * FROM series_points),
a AS (SELECT symbol, (max(idx) + 1) // 2 AS k FROM s GROUP BY symbol),
f AS (SELECT a.symbol, a.k, 100.0 / s.price AS f FROM a JOIN s ON s.symbol = a.symbol AND s.idx = a.k WHERE s.price <> 0)
SELECT s.symbol, s.idx, s.day,
       CASE WHEN f.k IS NOT NULL AND s.idx >= f.k THEN s.price * f.f ELSE s.price END AS price,
       s.volume
FROM s LEFT JOIN f USING (symbol)
