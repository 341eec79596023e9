WITH days AS (
  SELECT *, day - lag(day) OVER (PARTITION BY user_id ORDER BY day) - 1 AS idle
  FROM (SELECT DISTINCT user_id, ts::DATE AS day FROM requests
        WHERE user_id IS NOT NULL AND course_id IS NOT NULL AND ts IS NOT NULL)
), numbered AS (
  SELECT *, count(*) FILTER (idle > 0) OVER (PARTITION BY user_id ORDER BY day) AS streak FROM days
), runs AS (
  SELECT user_id, streak, count(*) AS n, min(day) AS first_day, max(idle) AS idle
  FROM numbered
  GROUP BY ALL
)
SELECT user_id, sum(n)::BIGINT AS active_days, count(*) AS streaks, max(n) AS longest_streak,
       first(first_day ORDER BY n DESC, first_day) AS longest_streak_start,
       coalesce(max(idle), 0) AS longest_break
FROM runs
GROUP BY user_id
