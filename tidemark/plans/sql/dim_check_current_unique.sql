-- Business keys with several current rows.
SELECT user_bk, COUNT(*) AS n_current FROM dim_user
WHERE _valid_to = TIMESTAMP '9999-12-31 23:59:59' AND user_bk IS NOT NULL
GROUP BY user_bk HAVING COUNT(*) >= 2
