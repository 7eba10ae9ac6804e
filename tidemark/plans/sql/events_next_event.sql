-- Every usable event with the user's next event time and action.
WITH ev AS (
    SELECT DISTINCT id, id_user, action, date_action
    FROM session_events
    WHERE id_user IS NOT NULL AND date_action IS NOT NULL
)
SELECT id, id_user, action, date_action,
       LEAD(date_action) OVER w AS next_action_time,
       LEAD(action) OVER w AS next_action_type
FROM ev
WINDOW w AS (PARTITION BY id_user ORDER BY date_action, id)
