-- Classification of every distinct staging key of batch 1.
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
keys AS (SELECT DISTINCT user_bk FROM stg),
scored AS (
    SELECT s.user_bk,
           MAX(CASE WHEN t.user_bk IS NULL THEN 0
                    WHEN t.country <> s.country OR t.city <> s.city THEN 3
                    WHEN t.country = s.country AND t.city = s.city AND t.name <> s.name THEN 2
                    ELSE 1 END) AS r
    FROM acc s
    LEFT JOIN dim_user t ON t.user_bk = s.user_bk AND t._valid_to = TIMESTAMP '9999-12-31 23:59:59'
    GROUP BY s.user_bk
)
SELECT k.user_bk,
       CASE WHEN sc.user_bk IS NULL THEN 'rejected'
            WHEN sc.r = 3 THEN 'type2' WHEN sc.r = 2 THEN 'type1'
            WHEN sc.r = 1 THEN 'unchanged' ELSE 'new' END AS change
FROM keys k LEFT JOIN scored sc ON k.user_bk = sc.user_bk
