-- Daily session hours counting only opens closed by the very next event.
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
SELECT id_user, CAST(date_action AS DATE) AS session_date,
       CAST(SUM(epoch_us(next_time) - epoch_us(date_action)) AS DOUBLE) / 3600000000.0 AS total_hours
FROM seq
WHERE action = 'open' AND next_action = 'close'
GROUP BY 1, 2
ORDER BY 1, 2
