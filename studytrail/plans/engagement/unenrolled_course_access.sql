SELECT user_id, course_id,
       CASE WHEN EXISTS (
         FROM enrollment_dim e WHERE e.user_id = r.user_id AND e.course_id = r.course_id
       ) THEN 'not_active' ELSE 'never_enrolled' END AS reason,
       count(*) AS requests, min(ts) AS first_at, max(ts) AS last_at
FROM {{distinct_requests}} r
ANTI JOIN (FROM enrollment_dim WHERE workflow_state = 'active') USING (user_id, course_id)
WHERE user_id IS NOT NULL AND course_id IS NOT NULL AND http_status < 400
GROUP BY user_id, course_id
