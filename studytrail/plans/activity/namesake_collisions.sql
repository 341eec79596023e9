WITH students AS (
  SELECT e.user_id, u.sortable_name,
         max(coalesce(e.last_activity_at, TIMESTAMP '1970-01-01')) AS own_activity_at
  FROM {{term_enrollments}} e JOIN user_dim u ON u.id = e.user_id
  WHERE u.sortable_name IS NOT NULL AND u.id IN (SELECT user_id FROM pseudonym_dim)
  GROUP BY ALL
)
SELECT user_id, sortable_name, count(*) OVER same_name AS namesakes, own_activity_at,
       max(own_activity_at) OVER same_name AS reported_activity_at,
       reported_activity_at > own_activity_at AS masked
FROM students
WINDOW same_name AS (PARTITION BY sortable_name)
QUALIFY namesakes > 1
