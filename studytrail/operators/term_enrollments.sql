SELECT *
FROM enrollment_dim
WHERE workflow_state = 'active'
  AND type = 'StudentEnrollment'
  AND course_section_id IN (
    SELECT s.id
    FROM course_section_dim s JOIN enrollment_term_dim t ON t.id = s.enrollment_term_id
    WHERE t.sis_source_id = '2022.Fall'
  )
