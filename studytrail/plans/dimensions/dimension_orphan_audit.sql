WITH checked(reference, target) AS (
  VALUES ('pseudonym_dim.user_id', 'user'), ('enrollment_dim.user_id', 'user'),
         ('requests.user_id', 'user'), ('course_section_dim.course_id', 'course'),
         ('enrollment_dim.course_id', 'course'), ('requests.course_id', 'course'),
         ('enrollment_dim.course_section_id', 'section'),
         ('course_section_dim.enrollment_term_id', 'term'), ('courses.account_id', 'account')
), uses(reference, id) AS (
  SELECT 'pseudonym_dim.user_id', user_id FROM pseudonym_dim
  UNION ALL SELECT 'enrollment_dim.user_id', user_id FROM enrollment_dim
  UNION ALL SELECT 'requests.user_id', user_id FROM requests
  UNION ALL SELECT 'course_section_dim.course_id', course_id FROM course_section_dim
  UNION ALL SELECT 'enrollment_dim.course_id', course_id FROM enrollment_dim
  UNION ALL SELECT 'requests.course_id', course_id FROM requests
  UNION ALL SELECT 'enrollment_dim.course_section_id', course_section_id FROM enrollment_dim
  UNION ALL SELECT 'course_section_dim.enrollment_term_id', enrollment_term_id
            FROM course_section_dim
  UNION ALL SELECT 'courses.account_id', account_id FROM courses
), known(target, id) AS (
  SELECT 'user', id FROM user_dim
  UNION ALL SELECT 'course', id FROM courses
  UNION ALL SELECT 'section', id FROM course_section_dim
  UNION ALL SELECT 'term', id FROM enrollment_term_dim
  UNION ALL SELECT 'account', id FROM accounts
)
SELECT c.reference, count(u.reference) AS n_rows, count(u.reference) - count(u.id) AS n_null,
       count(u.id) FILTER (k.id IS NULL) AS n_orphan_rows,
       count(DISTINCT u.id) FILTER (k.id IS NULL) AS n_orphan_ids
FROM checked c
LEFT JOIN uses u ON u.reference = c.reference
LEFT JOIN known k ON k.target = c.target AND k.id = u.id
GROUP BY c.reference
