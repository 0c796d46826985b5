-- First and last position and row count of each session.
WITH s AS (SELECT DISTINCT ON (symbol, idx) * FROM series_points)
SELECT symbol, day, min(idx) AS start_idx, max(idx) AS end_idx, count(*) AS rows
FROM s GROUP BY symbol, day
