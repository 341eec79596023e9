SELECT u.sortable_name, max(p.sis_user_id) AS sis_user_id,
       max(coalesce(e.last_activity_at, TIMESTAMP '1970-01-01')) AS last_activity_at,
       max(coalesce(p.last_request_at, TIMESTAMP '1970-01-01')) AS last_request_at,
       max(greatest(coalesce(p.current_login_at, TIMESTAMP '1970-01-01'),
                    coalesce(p.last_login_at, TIMESTAMP '1970-01-01'))) AS login_at
FROM {{term_enrollments}} e
JOIN user_dim u ON u.id = e.user_id
JOIN pseudonym_dim p ON p.user_id = u.id
WHERE u.sortable_name IS NOT NULL
GROUP BY u.sortable_name
