-- One row per event id (rows sharing an id are copies).
SELECT DISTINCT id, id_user, action, date_action, received_at FROM session_events
