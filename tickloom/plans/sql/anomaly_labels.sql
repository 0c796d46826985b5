-- One label interval per valid spec.
WITH s AS (SELECT DISTINCT * FROM anomaly_specs),
n AS (SELECT symbol, max(idx) + 1 AS n FROM series_points GROUP BY symbol),
x AS (
    SELECT s.*, n.n,
           coalesce(s.duration, CASE s.kind WHEN 'liquidity_halt' THEN 15 WHEN 'momentum_ignition' THEN 10
                    WHEN 'spoofing_oscillation' THEN 10 WHEN 'closing_imbalance' THEN 10
                    WHEN 'flash_crash' THEN 50 WHEN 'flash_spike' THEN 50 END) AS d
    FROM s LEFT JOIN n USING (symbol)
), c AS (
    SELECT *, CASE
        WHEN kind NOT IN ('gap','liquidity_halt','momentum_ignition','spoofing_oscillation','closing_imbalance','flash_crash','flash_spike','fat_finger') THEN 'unknown_kind'
        WHEN n IS NULL THEN 'unknown_symbol'
        WHEN duration IS NOT NULL AND duration < 1 THEN 'bad_duration'
        WHEN kind <> 'closing_imbalance' AND (start_idx IS NULL OR start_idx < 0 OR start_idx >= n
             OR (kind IN ('momentum_ignition', 'flash_crash', 'flash_spike') AND start_idx + d > n)) THEN 'bad_start'
        WHEN kind = 'closing_imbalance' AND (day_end IS NULL OR day_end < 1 OR day_end > n) THEN 'bad_day_end'
    END AS reason
    FROM x
), l AS (
    SELECT symbol, spec_id, kind,
           CASE kind WHEN 'gap' THEN 'gap_spike' WHEN 'closing_imbalance' THEN 'closing_balance'
                     WHEN 'fat_finger' THEN 'fat finger' ELSE kind END AS type,
           CASE WHEN kind = 'closing_imbalance' THEN greatest(day_end - d, 0) ELSE start_idx END AS start_idx,
           CASE kind WHEN 'gap' THEN start_idx + 1 WHEN 'fat_finger' THEN start_idx + 1
                     WHEN 'liquidity_halt' THEN start_idx + d
                     WHEN 'spoofing_oscillation' THEN least(start_idx + d, n)
                     WHEN 'momentum_ignition' THEN least(start_idx + 2 * d, n)
                     WHEN 'closing_imbalance' THEN day_end
                     ELSE least(start_idx + d + greatest(d, 3), n) END AS end_idx
    FROM c WHERE reason IS NULL
)
SELECT symbol, spec_id, kind, type, start_idx::BIGINT AS start_idx, end_idx::BIGINT AS end_idx FROM l
