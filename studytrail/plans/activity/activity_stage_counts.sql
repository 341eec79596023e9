WITH user_logins AS (
  SELECT p.user_id FROM pseudonym_dim p JOIN user_dim u ON u.id = p.user_id
), active AS (
  SELECT * FROM enrollment_dim WHERE workflow_state = 'active'
)
SELECT 'users' AS stage, count(*) AS n_rows, 5 AS n_cols FROM user_dim
UNION ALL SELECT 'logins', count(*), 8 FROM pseudonym_dim
UNION ALL SELECT 'terms', count(*), 6 FROM enrollment_term_dim
UNION ALL SELECT 'sections', count(*), 6 FROM course_section_dim
UNION ALL SELECT 'active_enrollments', count(*), 9 FROM active
UNION ALL SELECT 'user_logins', count(*), 8 FROM user_logins
UNION ALL SELECT 'section_terms', count(*), 7 FROM course_section_dim
UNION ALL SELECT 'enrollment_sections', count(*), 11 FROM active
UNION ALL SELECT 'term_students', count(*), 19
          FROM {{term_enrollments}} LEFT JOIN user_logins USING (user_id)
