-- Events whose action is not NULL and not exactly open or close.
SELECT DISTINCT id, action, CAST(length(action) AS INTEGER) AS n_chars
FROM session_events
WHERE action IS NOT NULL AND (action NOT IN ('open', 'close') OR length(action) > 10)
