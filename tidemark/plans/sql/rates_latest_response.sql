-- Raw answer of the highest run whose fetch succeeded, per day and base.
WITH runs AS (
    SELECT logical_date, base_currency, run_no,
           arg_max({'r': response_id, 's': status, 'f': fetched_at, 'b': body}, attempt) AS a
    FROM rate_responses GROUP BY logical_date, base_currency, run_no
),
ok AS (SELECT logical_date, base_currency, run_no, a.r AS response_id, a.f AS fetched_at, a.b AS body
       FROM runs WHERE a.s BETWEEN 200 AND 299)
SELECT logical_date, base_currency, arg_max(response_id, run_no) AS response_id, MAX(run_no) AS run_no,
       arg_max(fetched_at, run_no) AS fetched_at, arg_max({'b': body}, run_no).b AS body
FROM ok GROUP BY logical_date, base_currency
