-- Lake partitions holding rates of another day than their logical date.
SELECT base_currency, date, rate_date, CAST(date - rate_date AS INTEGER) AS lag_days, COUNT(*) AS n_rows
FROM stored_rates WHERE rate_date <> date GROUP BY ALL
