-- Staging keys that are NULL or repeated within a batch.
SELECT batch_id, user_bk, COUNT(*) AS n_rows,
       COUNT(DISTINCT (user_bk, name, country, city, batch_id, batch_ts)) AS n_distinct
FROM stg_user
GROUP BY batch_id, user_bk
HAVING user_bk IS NULL OR COUNT(*) >= 2
