-- Per event day: distinct ids, ids received after the day ended, last arrival.
SELECT CAST(date_action AS DATE) AS event_date,
       COUNT(DISTINCT id) AS n_events,
       COUNT(DISTINCT CASE WHEN received_at >= CAST(CAST(date_action AS DATE) + INTERVAL 1 DAY AS TIMESTAMP)
                           THEN id END) AS n_late,
       MAX(received_at) AS last_received_at
FROM session_events
WHERE id_user IS NOT NULL AND date_action IS NOT NULL
GROUP BY 1
