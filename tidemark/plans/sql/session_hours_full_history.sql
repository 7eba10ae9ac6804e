-- Hours per user and day over the whole history (as_of 2026-11-02 00:00).
WITH ev AS (
    SELECT DISTINCT id, id_user, action, date_action
    FROM session_events
    WHERE id_user IS NOT NULL AND date_action IS NOT NULL
),
seq AS (
    SELECT *,
           LEAD(date_action) OVER w AS next_time,
           LEAD(action) OVER w AS next_action
    FROM ev
    WINDOW w AS (PARTITION BY id_user ORDER BY date_action, id)
)
SELECT id_user, CAST(date_action AS DATE) AS session_date,
       CAST(SUM(epoch_us(CASE WHEN next_action = 'close' THEN next_time
                              ELSE TIMESTAMP '2026-11-02 00:00:00' END) - epoch_us(date_action)) AS DOUBLE)
           / 3600000000.0 AS total_hours
FROM seq
WHERE action = 'open'
GROUP BY 1, 2
