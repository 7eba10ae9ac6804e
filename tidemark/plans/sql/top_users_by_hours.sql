-- The ten users with the most session hours in the window.
WITH ev AS (
    SELECT DISTINCT id, id_user, action, date_action
    FROM session_events
    WHERE id_user IS NOT NULL AND date_action IS NOT NULL
      AND date_action >= TIMESTAMP '2026-10-15 00:00:00'
      AND date_action < TIMESTAMP '2026-10-25 00:00:00'
),
seq AS (
    SELECT *,
           LEAD(date_action) OVER w AS next_time,
           LEAD(action) OVER w AS next_action,
           LEAD(id) OVER w AS next_id,
           LAG(action) OVER w AS prev_action,
           LAG(id) OVER w AS prev_id
    FROM ev
    WINDOW w AS (PARTITION BY id_user ORDER BY date_action, id)
),
per_user AS (
    SELECT id_user,
           CAST(SUM(epoch_us(CASE WHEN next_action = 'close' THEN next_time
                                  ELSE TIMESTAMP '2026-10-24 12:00:00' END) - epoch_us(date_action)) AS DOUBLE)
               / 3600000000.0 AS total_hours,
           COUNT(*) AS n_sessions
    FROM seq WHERE action = 'open'
    GROUP BY id_user
)
SELECT CAST(row_number() OVER (ORDER BY total_hours DESC, id_user) AS INTEGER) AS rank,
       id_user, total_hours, n_sessions
FROM per_user
ORDER BY rank
LIMIT 10
