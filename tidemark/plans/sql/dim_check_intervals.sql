-- Rows with broken validity; overlaps by direct comparison of all pairs of a key.
SELECT user_sk, user_bk, 'null_key' AS problem FROM dim_user WHERE user_bk IS NULL
UNION ALL
SELECT user_sk, user_bk, 'null_bound' FROM dim_user WHERE _valid_from IS NULL OR _valid_to IS NULL
UNION ALL
SELECT user_sk, user_bk, 'empty_interval' FROM dim_user WHERE _valid_from >= _valid_to
UNION ALL
SELECT DISTINCT a.user_sk, a.user_bk, 'overlap'
FROM dim_user a JOIN dim_user b
  ON a.user_bk = b.user_bk AND a.user_sk <> b.user_sk
 AND a._valid_from < a._valid_to AND b._valid_from < b._valid_to
 AND a._valid_from < b._valid_to AND b._valid_from < a._valid_to
