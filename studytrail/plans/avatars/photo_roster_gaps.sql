WITH enrolled AS (
  SELECT sis_user_id AS sis_id FROM pseudonym_dim
  WHERE user_id IN (SELECT user_id FROM {{term_enrollments}})
), gaps AS (
  SELECT sis_id, 'not_on_roster' AS gap FROM (FROM enrolled EXCEPT FROM roster)
  UNION ALL
  SELECT sis_id, CASE WHEN sis_id IN (SELECT sis_user_id FROM pseudonym_dim)
                      THEN 'not_enrolled' ELSE 'unknown_id' END
  FROM (FROM roster EXCEPT FROM enrolled)
)
SELECT *, (SELECT count(*) FROM roster r WHERE r.sis_id = gaps.sis_id) AS roster_rows
FROM gaps
WHERE sis_id <> ''
