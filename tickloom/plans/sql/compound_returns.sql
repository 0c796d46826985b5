-- Start price times exp of the running sum of log returns (nulls add 0).
WITH r AS (SELECT DISTINCT ON (symbol, idx) * FROM return_paths)
SELECT r.symbol, r.idx,
       p.start_price * exp(sum(coalesce(r.log_return, 0)) OVER (PARTITION BY r.symbol ORDER BY r.idx
                                                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS price
FROM r JOIN path_params p USING (symbol)
