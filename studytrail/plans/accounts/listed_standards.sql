WITH owners AS (
  SELECT 'Account' AS context_type, id, grading_standards FROM accounts
  UNION ALL
  SELECT 'Course', id, grading_standards FROM courses
), entries AS (
  SELECT context_type, id AS context_id, generate_subscripts(grading_standards, 1) AS entry_no,
         unnest(grading_standards) AS standard
  FROM owners
)
SELECT context_type, context_id, entry_no::INT AS entry_no, standard.id AS standard_id,
       [grade FOR grade IN coalesce(standard.scheme, []) IF grade IS NOT NULL] AS grades
FROM entries
WHERE standard IS NOT NULL
