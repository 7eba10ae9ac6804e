-- Monthly average, minimum and maximum over publication days.
WITH pub AS (
    SELECT base_currency, currency_code, rate_date, arg_min(rate, date) AS rate
    FROM stored_rates GROUP BY base_currency, currency_code, rate_date
)
SELECT base_currency, currency_code, strftime(rate_date, '%Y-%m') AS month,
       COUNT(*) AS n_days, AVG(rate) AS avg_rate, MIN(rate) AS min_rate, MAX(rate) AS max_rate
FROM pub GROUP BY ALL
