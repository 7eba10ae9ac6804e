-- Sessions with the latest started of the user versions valid when they opened.
WITH events AS (
  SELECT DISTINCT ON (id) id, id_user, action, date_action FROM session_events
  WHERE id_user IS NOT NULL AND date_action IS NOT NULL
), paired AS (
  SELECT *, lead(date_action) OVER w AS next_time, coalesce(lead(action) OVER w = 'close', false) AS closed
  FROM events WINDOW w AS (PARTITION BY id_user ORDER BY date_action, id)
), sessions AS (
  SELECT id, id_user, date_action AS open_time, closed,
    CASE WHEN closed THEN next_time ELSE TIMESTAMP '2026-11-02 00:00:00' END AS close_time
  FROM paired WHERE action = 'open'
), keyed AS (
  SELECT s.*, d.user_sk, row_number() OVER (PARTITION BY s.id ORDER BY d._valid_from DESC NULLS LAST, d.user_sk) AS n
  FROM sessions s LEFT JOIN dim_user d
    ON d.user_bk = CAST(s.id_user AS VARCHAR) AND d._valid_from <= s.open_time AND s.open_time < d._valid_to
)
SELECT id AS session_id, coalesce(user_sk, 'inferred-' || id_user) AS user_sk, open_time, close_time, closed,
  (epoch_us(close_time) - epoch_us(open_time)) / 3600000000.0 AS hours
FROM keyed WHERE n = 1
