-- Every constraint violation, one row per id and reason.
SELECT DISTINCT id, 'id_user_null' AS reason, action FROM session_events WHERE id_user IS NULL
UNION
SELECT DISTINCT id, 'date_action_null', action FROM session_events WHERE date_action IS NULL
UNION
SELECT DISTINCT id, 'action_domain', action FROM session_events
WHERE action IS NOT NULL AND (action NOT IN ('open', 'close') OR length(action) > 10)
