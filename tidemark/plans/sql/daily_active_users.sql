-- Distinct users and distinct event ids per calendar day.
SELECT CAST(date_action AS DATE) AS event_date,
       COUNT(DISTINCT id_user) AS active_users,
       COUNT(DISTINCT id) AS n_events
FROM session_events
WHERE id_user IS NOT NULL AND date_action IS NOT NULL
GROUP BY 1
