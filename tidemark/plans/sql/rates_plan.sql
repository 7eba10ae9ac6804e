-- Days and bases since 2026-05-01 that have no stored partition.
WITH bases AS (SELECT DISTINCT base_currency FROM rate_responses),
days AS (SELECT CAST(d AS DATE) AS logical_date FROM range(DATE '2026-05-01', DATE '2026-11-01', INTERVAL 1 DAY) t(d))
SELECT d.logical_date, b.base_currency FROM days d, bases b
WHERE NOT EXISTS (SELECT 1 FROM stored_rates s WHERE s.base_currency = b.base_currency AND s.date = d.logical_date)
