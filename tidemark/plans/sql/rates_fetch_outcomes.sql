-- Per fetch run: attempts, final status, success, first and last fetch time.
SELECT logical_date, base_currency, run_no, COUNT(*) AS attempts,
       arg_max({'s': status}, attempt).s AS final_status,
       coalesce(arg_max({'s': status}, attempt).s BETWEEN 200 AND 299, false) AS succeeded,
       MIN(fetched_at) AS first_fetched_at, MAX(fetched_at) AS last_fetched_at
FROM rate_responses
GROUP BY logical_date, base_currency, run_no
