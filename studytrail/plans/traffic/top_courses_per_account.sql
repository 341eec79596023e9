WITH weekly AS (
  SELECT c.account_id, date_trunc('week', ts)::DATE AS week_start, course_id, c.name AS course_name,
         count(DISTINCT user_id) AS users, count(*) AS requests
  FROM {{distinct_requests}} r JOIN courses c ON c.id = r.course_id
  WHERE user_id IS NOT NULL AND ts IS NOT NULL AND c.account_id IS NOT NULL
  GROUP BY ALL
)
SELECT account_id, week_start,
       (row_number() OVER (
         PARTITION BY account_id, week_start ORDER BY users DESC, requests DESC, course_id
       ))::INT AS place,
       course_id, course_name, users, requests
FROM weekly
QUALIFY place <= 3
