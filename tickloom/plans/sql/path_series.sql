-- Price, volume and session per path position.
WITH r AS (SELECT DISTINCT ON (symbol, idx) * FROM return_paths),
a AS (SELECT symbol, avg(abs(log_return)) AS a FROM r GROUP BY symbol)
SELECT r.symbol, r.idx, (r.idx // 23400)::BIGINT AS day,
       p.start_price * exp(sum(coalesce(r.log_return, 0)) OVER (PARTITION BY r.symbol ORDER BY r.idx
                                                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS price,
       CASE WHEN a.a <> 0 THEN p.vol_level * (0.4 + 0.6 * abs(r.log_return) / a.a) END AS volume
FROM r JOIN path_params p USING (symbol) JOIN a USING (symbol)
