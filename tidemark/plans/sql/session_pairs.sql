-- Sessions of the window with open and close times, one row per open.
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
)
SELECT id, id_user, date_action AS open_time,
       CASE WHEN next_action = 'close' THEN next_time ELSE TIMESTAMP '2026-10-24 12:00:00' END AS close_time,
       coalesce(next_action = 'close', false) AS closed,
       CAST(date_action AS DATE) AS session_date,
       CAST(epoch_us(CASE WHEN next_action = 'close' THEN next_time ELSE TIMESTAMP '2026-10-24 12:00:00' END)
            - epoch_us(date_action) AS DOUBLE) / 1e6 AS duration_seconds
FROM seq
WHERE action = 'open'
