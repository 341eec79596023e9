WITH candidates AS (
  SELECT id AS course_id, 'course' AS source, NULL::BIGINT AS source_account_id, 0 AS distance,
         grading_standards
  FROM courses
  UNION ALL
  SELECT c.id, 'account', a.id, w.distance + 1, a.grading_standards
  FROM courses c JOIN {{ancestry}} w USING (account_id) JOIN accounts a ON a.id = w.ancestor_id
), nearest AS (
  SELECT * FROM candidates
  WHERE len(grading_standards) > 0
  QUALIFY distance = min(distance) OVER (PARTITION BY course_id)
)
SELECT c.id AS course_id, coalesce(source, 'none') AS source, source_account_id, distance,
       n.grading_standards[1].id AS standard_id, n.grading_standards[1].title AS title
FROM courses c LEFT JOIN nearest n ON n.course_id = c.id
