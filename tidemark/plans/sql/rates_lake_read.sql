-- July 2026 of the lake, all bases.
SELECT base_currency, date, currency_code, rate_date, rate FROM stored_rates
WHERE date BETWEEN DATE '2026-07-01' AND DATE '2026-07-31'
