SELECT s.id AS section_id, s.course_id, t.sis_source_id AS section_term,
       c.term.sis_term_id AS course_term,
       (SELECT count(DISTINCT user_id) FROM enrollment_dim e
        WHERE e.course_section_id = s.id AND workflow_state = 'active'
          AND type = 'StudentEnrollment') AS active_students
FROM course_section_dim s
JOIN courses c ON c.id = s.course_id
LEFT JOIN enrollment_term_dim t ON t.id = s.enrollment_term_id
WHERE t.sis_source_id IS DISTINCT FROM c.term.sis_term_id
