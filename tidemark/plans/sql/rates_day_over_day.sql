-- Change between consecutive publication days per base and code.
WITH pub AS (
    SELECT base_currency, currency_code, rate_date, arg_min(rate, date) AS rate
    FROM stored_rates GROUP BY base_currency, currency_code, rate_date
),
w AS (
    SELECT *, LAG(rate_date) OVER s AS prev_rate_date, LAG(rate) OVER s AS prev_rate
    FROM pub WINDOW s AS (PARTITION BY base_currency, currency_code ORDER BY rate_date)
)
SELECT base_currency, currency_code, rate_date, rate, prev_rate_date, prev_rate, rate / prev_rate - 1 AS pct_change
FROM w WHERE prev_rate_date IS NOT NULL
