-- Surrogate keys that are NULL or repeated.
SELECT user_sk, COUNT(*) AS n_rows FROM dim_user GROUP BY user_sk HAVING user_sk IS NULL OR COUNT(*) >= 2
