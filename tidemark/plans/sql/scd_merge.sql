-- Type 1 / type 2 merge of staging batch 1, in two steps like a MERGE
-- followed by an INSERT ... SELECT: first expire or overwrite current rows,
-- then insert staging rows whose key has no current row left.
WITH stg AS (
    SELECT DISTINCT user_bk, name, country, city FROM stg_user WHERE batch_id = 1
),
acc AS (
    SELECT * FROM stg
    WHERE user_bk IN (SELECT user_bk FROM stg WHERE user_bk IS NOT NULL GROUP BY user_bk HAVING COUNT(*) = 1)
),
load AS (
    SELECT MIN(batch_ts) AS l FROM stg_user WHERE batch_id = 1
),
updated AS (
    SELECT t.user_sk, t.user_bk,
           CASE WHEN t.country = s.country AND t.city = s.city AND t.name <> s.name
                THEN s.name ELSE t.name END AS name,
           t.country, t.city, t._valid_from,
           CASE WHEN t.country <> s.country OR t.city <> s.city
                THEN (SELECT l FROM load) ELSE t._valid_to END AS _valid_to
    FROM dim_user t
    LEFT JOIN acc s ON t.user_bk = s.user_bk
    WHERE t._valid_to = TIMESTAMP '9999-12-31 23:59:59' AND t.user_bk IS NOT NULL
),
kept AS (
    SELECT * FROM dim_user
    WHERE NOT (coalesce(_valid_to = TIMESTAMP '9999-12-31 23:59:59', false) AND user_bk IS NOT NULL)
),
inserted AS (
    SELECT s.user_bk, s.name, s.country, s.city
    FROM acc s
    WHERE NOT EXISTS (
        SELECT 1 FROM updated u
        WHERE u.user_bk = s.user_bk AND u._valid_to = TIMESTAMP '9999-12-31 23:59:59'
    )
)
SELECT user_sk, user_bk, name, country, city, _valid_from, _valid_to FROM kept
UNION ALL
SELECT user_sk, user_bk, name, country, city, _valid_from, _valid_to FROM updated
UNION ALL
SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-' || substr(h, 21, 12),
       user_bk, name, country, city, (SELECT l FROM load), TIMESTAMP '9999-12-31 23:59:59'
FROM (SELECT *, sha256(user_bk || '|' || strftime((SELECT l FROM load), '%Y-%m-%d %H:%M:%S.%f') || '|1') AS h FROM inserted)
