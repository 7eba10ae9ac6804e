-- Event ids that are NULL or repeated, with row and distinct-row counts.
SELECT id, COUNT(*) AS n_rows,
       COUNT(DISTINCT (id, id_user, action, date_action, received_at)) AS n_distinct
FROM session_events
GROUP BY id
HAVING COUNT(*) >= 2 OR id IS NULL
