WITH active AS (
  SELECT * FROM enrollment_dim
  WHERE workflow_state = 'active' AND user_id IS NOT NULL AND course_id IS NOT NULL
), staff AS (
  SELECT DISTINCT course_id, user_id FROM active WHERE type IN ('TeacherEnrollment', 'TaEnrollment')
), students AS (
  SELECT course_id, user_id FROM active WHERE type = 'StudentEnrollment' EXCEPT SELECT * FROM staff
), staff_days AS (
  SELECT course_id, ts::DATE AS day, max(ts) AS seen_at
  FROM requests JOIN staff USING (course_id, user_id)
  WHERE ts IS NOT NULL
  GROUP BY ALL
), student_days AS (
  SELECT DISTINCT course_id, ts::DATE AS day
  FROM requests JOIN students USING (course_id, user_id)
  WHERE ts IS NOT NULL
), unattended AS (
  SELECT course_id FROM student_days s
  ANTI JOIN staff_days t ON t.course_id = s.course_id AND t.day BETWEEN s.day - 6 AND s.day
)
SELECT course_id, students,
       (SELECT count(*) FROM staff x WHERE x.course_id = c.course_id) AS staff,
       (SELECT count(*) FROM student_days x WHERE x.course_id = c.course_id) AS student_days,
       (SELECT count(*) FROM staff_days x WHERE x.course_id = c.course_id) AS staff_days,
       (SELECT count(*) FROM unattended x WHERE x.course_id = c.course_id) AS unattended_days,
       (SELECT max(seen_at) FROM staff_days x WHERE x.course_id = c.course_id) AS staff_last_seen_at
FROM (SELECT course_id, count(*) AS students FROM students GROUP BY course_id) c
