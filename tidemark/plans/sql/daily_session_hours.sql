-- Hours per user and day over the 10 days ending 2026-10-24 (as_of 12:00),
-- each open ended by an immediately following close or else by as_of.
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
           LEAD(action) OVER w AS next_action
    FROM ev
    WINDOW w AS (PARTITION BY id_user ORDER BY date_action, id)
),
pairs AS (
    SELECT id_user,
           CAST(date_action AS DATE) AS session_date,
           epoch_us(CASE WHEN next_action = 'close' THEN next_time
                         ELSE TIMESTAMP '2026-10-24 12:00:00' END) - epoch_us(date_action) AS micros
    FROM seq
    WHERE action = 'open'
)
SELECT id_user, session_date, CAST(SUM(micros) AS DOUBLE) / 3600000000.0 AS total_hours
FROM pairs
GROUP BY id_user, session_date
ORDER BY id_user, session_date
