-- Per user hours and sessions with the single current profile row, if any.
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
totals AS (
    SELECT id_user, CAST(SUM(micros) AS DOUBLE) / 3600000000.0 AS total_hours, COUNT(*) AS n_sessions
    FROM pairs GROUP BY id_user
),
cur AS (
    SELECT user_bk, COUNT(*) AS n, MIN(name) AS name, MIN(country) AS country, MIN(city) AS city
    FROM dim_user WHERE _valid_to = TIMESTAMP '9999-12-31 23:59:59' AND user_bk IS NOT NULL
    GROUP BY user_bk
)
SELECT t.id_user, t.total_hours, t.n_sessions,
       CASE WHEN c.n = 1 THEN c.name END AS name,
       CASE WHEN c.n = 1 THEN c.country END AS country,
       CASE WHEN c.n = 1 THEN c.city END AS city
FROM totals t LEFT JOIN cur c ON c.user_bk = CAST(t.id_user AS VARCHAR)
