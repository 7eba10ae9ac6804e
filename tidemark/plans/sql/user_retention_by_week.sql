WITH weeks AS (
  SELECT DISTINCT id_user, CAST(date_trunc('week', date_action) AS DATE) AS week
  FROM session_events WHERE id_user IS NOT NULL AND date_action IS NOT NULL
), cohorts AS (SELECT id_user, min(week) AS cohort_week FROM weeks GROUP BY id_user),
sizes AS (SELECT cohort_week, count(*) AS cohort_users FROM cohorts GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) / 7 AS INT) AS weeks_after, cohort_users,
       count(*) AS active_users, count(*) / cohort_users AS retention
FROM weeks JOIN cohorts USING (id_user) JOIN sizes USING (cohort_week)
GROUP BY cohort_week, week, cohort_users
