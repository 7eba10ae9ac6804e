-- Versions started and ended per month, sentinel bounds excluded.
WITH s AS (
    SELECT strftime(_valid_from, '%Y-%m') AS month, COUNT(*) AS n_started, COUNT(DISTINCT user_bk) AS n_keys_changed
    FROM dim_user WHERE _valid_from IS NOT NULL AND _valid_from <> TIMESTAMP '1000-01-01 00:00:00'
    GROUP BY 1
),
e AS (
    SELECT strftime(_valid_to, '%Y-%m') AS month, COUNT(*) AS n_ended
    FROM dim_user WHERE _valid_to IS NOT NULL AND _valid_to <> TIMESTAMP '9999-12-31 23:59:59'
    GROUP BY 1
)
SELECT coalesce(s.month, e.month) AS month,
       coalesce(s.n_started, 0) AS n_started,
       coalesce(e.n_ended, 0) AS n_ended,
       coalesce(s.n_keys_changed, 0) AS n_keys_changed
FROM s FULL OUTER JOIN e ON s.month = e.month
