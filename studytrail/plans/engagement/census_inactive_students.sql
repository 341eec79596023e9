WITH sightings AS (
  SELECT user_id, course_id, last_activity_at AS seen_at FROM {{term_enrollments}}
  UNION ALL
  SELECT user_id, course_id, ts FROM requests
), students AS (
  SELECT user_id, course_id,
         max(seen_at) FILTER (seen_at < TIMESTAMP '2022-11-14') AS last_seen_at
  FROM {{term_classes}} JOIN sightings USING (user_id, course_id)
  GROUP BY ALL
), teachers AS (
  SELECT course_id, list_sort(list(DISTINCT user_id)) AS ids
  FROM enrollment_dim
  WHERE workflow_state = 'active' AND type = 'TeacherEnrollment' AND user_id IS NOT NULL
  GROUP BY course_id
)
SELECT user_id, course_id, last_seen_at,
       (DATE '2022-11-14' - last_seen_at::DATE)::INT AS idle_days, coalesce(ids, []) AS teacher_ids
FROM students LEFT JOIN teachers USING (course_id)
WHERE last_seen_at IS NULL OR last_seen_at < TIMESTAMP '2022-11-14' - INTERVAL 14 DAYS
