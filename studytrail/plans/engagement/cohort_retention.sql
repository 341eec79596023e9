WITH weeks AS (
  SELECT DISTINCT course_id, user_id, date_trunc('week', ts)::DATE AS week FROM requests
  WHERE user_id IS NOT NULL AND course_id IS NOT NULL AND ts IS NOT NULL
), members AS (
  SELECT *, count(*) OVER (PARTITION BY course_id, cohort_week) AS cohort_users
  FROM (SELECT course_id, user_id, min(week) AS cohort_week FROM weeks GROUP BY ALL)
)
SELECT course_id, cohort_week, ((week - cohort_week) // 7)::INT AS week_offset, cohort_users,
       count(*) AS active_users, count(*) / cohort_users AS retention
FROM members JOIN weeks USING (course_id, user_id)
GROUP BY course_id, cohort_week, week_offset, cohort_users
