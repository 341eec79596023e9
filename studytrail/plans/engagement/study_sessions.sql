WITH paused AS (
  SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTES,
                     true) AS opens
  FROM {{distinct_requests}}
  WHERE user_id IS NOT NULL AND ts IS NOT NULL
), numbered AS (
  SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY ts) AS session_no
  FROM paused
)
SELECT user_id, min(ts) AS started_at, max(ts) AS ended_at, session_no, count(*) AS requests,
       count(DISTINCT course_id) AS courses,
       (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS duration_seconds,
       first(controller ORDER BY ts, controller NULLS LAST) AS entry_tool,
       first(controller ORDER BY ts DESC, controller NULLS LAST) AS exit_tool
FROM numbered
GROUP BY user_id, session_no
