WITH weekly AS (
  SELECT user_id, date_trunc('week', ts)::DATE AS week, count(*) AS n
  FROM {{distinct_requests}}
  WHERE user_id IS NOT NULL AND course_id IS NOT NULL AND ts IS NOT NULL
  GROUP BY ALL
), candidates AS (
  SELECT DISTINCT user_id, week + unnest([7, 14, 21, 28]) AS week_start FROM weekly
), compared AS (
  SELECT c.user_id, week_start,
         coalesce(sum(n) FILTER (week = week_start), 0)::BIGINT AS requests,
         (sum(n) FILTER (week < week_start))::BIGINT AS previous_requests
  FROM candidates c
  JOIN weekly w ON w.user_id = c.user_id AND week BETWEEN week_start - 28 AND week_start
  GROUP BY ALL
)
SELECT *, requests / (previous_requests / 4) AS ratio
FROM compared
WHERE previous_requests >= 20 AND previous_requests >= 16 * requests
  AND week_start <= (SELECT max(week) FROM weekly)
