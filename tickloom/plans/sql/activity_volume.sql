-- Volume level spread by move size: level * (0.4 + 0.6 * |r| / mean |r|).
WITH r AS (SELECT DISTINCT ON (symbol, idx) * FROM return_paths),
a AS (SELECT symbol, avg(abs(log_return)) AS a FROM r GROUP BY symbol)
SELECT r.symbol, r.idx,
       CASE WHEN a.a <> 0 THEN p.vol_level * (0.4 + 0.6 * abs(r.log_return) / a.a) END AS volume
FROM r JOIN path_params p USING (symbol) JOIN a USING (symbol)
