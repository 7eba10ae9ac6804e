WITH e AS (
  SELECT DISTINCT ON (id) id, id_user, action, date_action FROM session_events
  WHERE id_user IS NOT NULL AND date_action IS NOT NULL ORDER BY id
), n AS (
  SELECT *, lead(action) OVER w AS na, lead(date_action) OVER w AS nt
  FROM e WINDOW w AS (PARTITION BY id_user ORDER BY date_action, id)
), s AS (
  SELECT CAST(d AS DATE) AS day, greatest(date_action, CAST(d AS TIMESTAMP)) AS o, nt AS c
  FROM n, unnest(generate_series(date_trunc('day', date_action), nt, INTERVAL 1 DAY)) AS u(d)
  WHERE action = 'open' AND na = 'close' AND nt > date_action AND nt > d
), busy AS (
  SELECT i.day, i.o, count(*) AS users
  FROM (SELECT DISTINCT day, o FROM s) i JOIN s ON s.day = i.day AND s.o <= i.o AND i.o < s.c
  GROUP BY i.day, i.o
), ranked AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY users DESC, o) AS r FROM busy)
SELECT day AS session_date, users AS peak_users, o AS peak_at FROM ranked WHERE r = 1
