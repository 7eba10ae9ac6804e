-- Least-squares fit of ln(rate) on days since 2026-05-01 per base and code.
WITH pub AS (
    SELECT base_currency, currency_code, rate_date, arg_min(rate, date) AS rate
    FROM stored_rates GROUP BY base_currency, currency_code, rate_date
),
xy AS (SELECT base_currency, currency_code, CAST(rate_date - DATE '2026-05-01' AS DOUBLE) AS x, ln(rate) AS y FROM pub)
SELECT base_currency, currency_code, COUNT(*) AS n_points,
       (COUNT(*) * SUM(x * y) - SUM(x) * SUM(y)) / (COUNT(*) * SUM(x * x) - SUM(x) * SUM(x)) AS slope,
       (SUM(y) - (COUNT(*) * SUM(x * y) - SUM(x) * SUM(y)) / (COUNT(*) * SUM(x * x) - SUM(x) * SUM(x)) * SUM(x)) / COUNT(*) AS intercept
FROM xy GROUP BY ALL HAVING COUNT(*) >= 2
