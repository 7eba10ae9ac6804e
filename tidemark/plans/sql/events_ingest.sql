-- Clean events: good rows once per id, plus the event date.
SELECT DISTINCT id, id_user, action, date_action, received_at, CAST(date_action AS DATE) AS event_date
FROM session_events
WHERE id_user IS NOT NULL AND date_action IS NOT NULL
  AND (action IS NULL OR (action IN ('open', 'close') AND length(action) <= 10))
