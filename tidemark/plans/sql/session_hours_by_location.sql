-- Hours per day by the location valid when each session opened.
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
    SELECT id, id_user, date_action AS open_time, CAST(date_action AS DATE) AS session_date,
           epoch_us(CASE WHEN next_action = 'close' THEN next_time
                         ELSE TIMESTAMP '2026-10-24 12:00:00' END) - epoch_us(date_action) AS micros
    FROM seq WHERE action = 'open'
),
matches AS (
    SELECT p.id, COUNT(d.user_bk) AS m, MIN(d.country) AS country, MIN(d.city) AS city
    FROM pairs p LEFT JOIN dim_user d
      ON d.user_bk = CAST(p.id_user AS VARCHAR)
     AND d._valid_from <= p.open_time AND p.open_time < d._valid_to
    GROUP BY p.id
)
SELECT p.session_date,
       CASE WHEN m.m = 1 THEN m.country END AS country,
       CASE WHEN m.m = 1 THEN m.city END AS city,
       CAST(SUM(p.micros) AS DOUBLE) / 3600000000.0 AS total_hours,
       COUNT(DISTINCT p.id_user) AS n_users
FROM pairs p JOIN matches m USING (id)
GROUP BY 1, 2, 3
