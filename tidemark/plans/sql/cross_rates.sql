-- Every ordered pair of codes in a partition, the base at rate 1.
WITH q AS (
    SELECT base_currency, date, currency_code AS code, rate FROM stored_rates
    UNION ALL
    SELECT DISTINCT base_currency, date, base_currency, 1.0 FROM stored_rates
),
rd AS (SELECT base_currency, date, MIN(rate_date) AS rate_date FROM stored_rates GROUP BY ALL)
SELECT f.base_currency, f.date, f.code AS from_code, t.code AS to_code, rd.rate_date, t.rate / f.rate AS rate
FROM q f JOIN q t ON f.base_currency = t.base_currency AND f.date = t.date AND f.code <> t.code
JOIN rd ON rd.base_currency = f.base_currency AND rd.date = f.date
