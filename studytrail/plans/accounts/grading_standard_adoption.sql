SELECT c.account_id, c.term.sis_term_id AS sis_term_id, count(DISTINCT c.id) AS n_courses,
       count(DISTINCT c.id) FILTER (len(grading_standards) > 0) AS custom_courses,
       custom_courses / n_courses AS custom_share, count(DISTINCT user_id) AS students,
       count(DISTINCT user_id) FILTER (len(grading_standards) > 0) AS custom_students
FROM courses c
LEFT JOIN enrollment_dim e
  ON e.course_id = c.id AND workflow_state = 'active' AND type = 'StudentEnrollment'
GROUP BY 1, 2
