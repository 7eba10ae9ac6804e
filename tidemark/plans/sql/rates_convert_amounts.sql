WITH good AS (SELECT * FROM stored_rates WHERE rate > 0 AND isfinite(rate)),
looked AS (
  SELECT p.*,
    (SELECT max(date) FROM good g WHERE g.base_currency = p.base_currency AND g.currency_code = p.from_currency
       AND g.date <= CAST(p.paid_at AS DATE)) AS fd,
    (SELECT max(date) FROM good g WHERE g.base_currency = p.base_currency AND g.currency_code = p.to_currency
       AND g.date <= CAST(p.paid_at AS DATE)) AS td
  FROM payments p
), rated AS (
  SELECT l.payment_id, l.amount,
    CASE WHEN from_currency = l.base_currency THEN 1.0 ELSE f.rate END AS rf,
    CASE WHEN to_currency = l.base_currency THEN 1.0 ELSE t.rate END AS rt,
    CASE WHEN from_currency = l.base_currency THEN NULL ELSE fd END AS from_date,
    CASE WHEN to_currency = l.base_currency THEN NULL ELSE td END AS to_date
  FROM looked l
  LEFT JOIN good f ON f.base_currency = l.base_currency AND f.currency_code = l.from_currency AND f.date = fd
  LEFT JOIN good t ON t.base_currency = l.base_currency AND t.currency_code = l.to_currency AND t.date = td
)
SELECT payment_id, rt / rf AS rate, amount * (rt / rf) AS converted, from_date, to_date FROM rated
