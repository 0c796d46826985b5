-- 60-row bars of the path series, full bars only.
WITH r AS (SELECT DISTINCT ON (symbol, idx) * FROM return_paths),
a AS (SELECT symbol, avg(abs(log_return)) AS a FROM r GROUP BY symbol),
s AS (
    SELECT r.symbol, r.idx,
           p.start_price * exp(sum(coalesce(r.log_return, 0)) OVER (PARTITION BY r.symbol ORDER BY r.idx
                                                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS price,
           CASE WHEN a.a <> 0 THEN p.vol_level * (0.4 + 0.6 * abs(r.log_return) / a.a) END AS volume
    FROM r JOIN path_params p USING (symbol) JOIN a USING (symbol)
)
SELECT symbol, (idx // 60)::BIGINT AS bar_idx, (idx // 60 // 390)::BIGINT AS day,
       first(price ORDER BY idx) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY idx) AS close, sum(volume) AS volume
FROM s GROUP BY symbol, idx // 60 HAVING count(*) = 60
