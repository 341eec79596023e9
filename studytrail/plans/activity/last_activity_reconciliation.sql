WITH compared AS (
  SELECT e.id AS enrollment_id, user_id, course_id, e.last_activity_at AS recorded_at,
         (SELECT max(ts) FROM requests r
          WHERE r.user_id = e.user_id AND r.course_id = e.course_id) AS logged_at
  FROM enrollment_dim e
  WHERE workflow_state = 'active' AND user_id IS NOT NULL AND course_id IS NOT NULL
)
SELECT *,
       CASE WHEN recorded_at IS NULL AND logged_at IS NULL THEN 'no_activity'
            WHEN recorded_at IS NULL THEN 'log_only'
            WHEN logged_at IS NULL THEN 'record_only'
            WHEN logged_at > recorded_at + INTERVAL 1 HOUR THEN 'record_behind'
            WHEN logged_at < recorded_at - INTERVAL 1 HOUR THEN 'record_ahead'
            ELSE 'agrees' END AS status
FROM compared
