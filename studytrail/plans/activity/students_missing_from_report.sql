SELECT e.user_id,
       CASE WHEN u.id IS NULL THEN 'unknown_user'
            WHEN p.user_id IS NULL THEN 'no_login'
            WHEN u.sortable_name IS NULL THEN 'no_name' END AS reason,
       count(*) AS enrollments, max(e.last_activity_at) AS last_activity_at
FROM {{term_enrollments}} e
LEFT JOIN user_dim u ON u.id = e.user_id
LEFT JOIN (SELECT DISTINCT user_id FROM pseudonym_dim) p ON p.user_id = e.user_id
WHERE e.user_id IS NOT NULL AND reason IS NOT NULL
GROUP BY ALL
