-- ln(price_i / price_(i-1)); null at the first row, after a gap and for zero prices.
WITH s AS (SELECT DISTINCT ON (symbol, idx) * FROM series_points)
SELECT c.symbol, c.idx,
       CASE WHEN c.price <> 0 AND p.price <> 0 THEN ln(c.price / p.price) END AS log_return
FROM s c LEFT JOIN s p ON p.symbol = c.symbol AND p.idx = c.idx - 1
