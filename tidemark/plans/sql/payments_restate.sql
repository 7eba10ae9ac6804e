-- The lake before and after the fetched partitions replace its own.
WITH fetched AS ({rates_etl}),
lakes AS (
  SELECT 'old' AS state, base_currency, date, currency_code, rate FROM stored_rates
  UNION ALL SELECT 'new', base_currency, date, currency_code, rate FROM fetched
  UNION ALL SELECT 'new', base_currency, date, currency_code, rate FROM stored_rates s
    WHERE NOT EXISTS (FROM fetched f WHERE f.base_currency = s.base_currency AND f.date = s.date)
), good AS (SELECT * FROM lakes WHERE rate > 0 AND isfinite(rate)),
rated AS (
  SELECT p.payment_id, p.amount,
    CASE WHEN p.from_currency = p.base_currency THEN 1 ELSE o.rate END AS old_rate,
    CASE WHEN p.from_currency = p.base_currency THEN 1 ELSE n.rate END AS new_rate
  FROM payments p
  ASOF LEFT JOIN (FROM good WHERE state = 'old') o
    ON o.base_currency = p.base_currency AND o.currency_code = p.from_currency AND o.date <= CAST(p.paid_at AS DATE)
  ASOF LEFT JOIN (FROM good WHERE state = 'new') n
    ON n.base_currency = p.base_currency AND n.currency_code = p.from_currency AND n.date <= CAST(p.paid_at AS DATE)
)
SELECT payment_id, old_rate, new_rate, amount / old_rate AS old_value, amount / new_rate AS new_value
FROM rated WHERE old_rate IS DISTINCT FROM new_rate
