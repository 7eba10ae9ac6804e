-- Events missing a required user or time, one row per id and column.
SELECT DISTINCT id, 'id_user' AS "column" FROM session_events WHERE id_user IS NULL
UNION
SELECT DISTINCT id, 'date_action' AS "column" FROM session_events WHERE date_action IS NULL
