-- Monthly payment totals in the base currency by the payer's country when paying.
WITH numbered AS (SELECT row_number() OVER () AS n, * FROM payments),
placed AS (
    SELECT p.n, CASE WHEN COUNT(d.user_bk) = 1 THEN MIN(d.country) END AS country
    FROM numbered p
    LEFT JOIN dim_user d ON d.user_bk = p.user_bk AND d._valid_from <= p.paid_at AND p.paid_at < d._valid_to
    GROUP BY p.n
),
priced AS (
    SELECT p.n, arg_max(s.rate, s.date) AS rate
    FROM numbered p
    JOIN stored_rates s ON s.base_currency = p.base_currency AND s.currency_code = p.from_currency
        AND s.date <= CAST(p.paid_at AS DATE) AND s.rate > 0 AND isfinite(s.rate)
    GROUP BY p.n
),
valued AS (
    SELECT p.*, placed.country,
           p.amount / CASE WHEN p.from_currency = p.base_currency THEN 1 ELSE priced.rate END AS value
    FROM numbered p JOIN placed USING (n) LEFT JOIN priced USING (n)
)
SELECT base_currency, strftime(paid_at, '%Y-%m') AS month, country, COUNT(*) AS n_payments,
       COUNT(*) FILTER (WHERE value IS NULL) AS n_unconverted, SUM(value) AS total
FROM valued
GROUP BY ALL
