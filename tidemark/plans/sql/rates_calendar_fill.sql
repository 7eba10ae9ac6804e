-- A rate for every day of 2026-05-01..2026-09-30 per base and code, carried forward.
WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-05-01', DATE '2026-10-01', INTERVAL 1 DAY) t(d)),
series AS (SELECT DISTINCT base_currency, currency_code FROM stored_rates),
pick AS (
    SELECT s.base_currency, d.day, s.currency_code,
           (SELECT MAX(r.date) FROM stored_rates r
            WHERE r.base_currency = s.base_currency AND r.currency_code = s.currency_code AND r.date <= d.day) AS source_date
    FROM series s, days d
)
SELECT p.base_currency, p.day AS date, p.currency_code, r.rate, p.source_date
FROM pick p JOIN stored_rates r
  ON r.base_currency = p.base_currency AND r.currency_code = p.currency_code AND r.date = p.source_date
