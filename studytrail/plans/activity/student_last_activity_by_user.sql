SELECT t.id AS term_id, e.user_id, t.sis_source_id AS sis_term_id, u.sortable_name,
       max(p.sis_user_id) AS sis_user_id,
       max(coalesce(e.last_activity_at, TIMESTAMP '1970-01-01')) AS last_activity_at,
       max(coalesce(p.last_request_at, TIMESTAMP '1970-01-01')) AS last_request_at,
       max(greatest(coalesce(p.current_login_at, TIMESTAMP '1970-01-01'),
                    coalesce(p.last_login_at, TIMESTAMP '1970-01-01'))) AS login_at
FROM enrollment_dim e
JOIN course_section_dim s ON s.id = e.course_section_id
JOIN enrollment_term_dim t ON t.id = s.enrollment_term_id
JOIN user_dim u ON u.id = e.user_id
JOIN pseudonym_dim p ON p.user_id = u.id
WHERE e.workflow_state = 'active' AND e.type = 'StudentEnrollment'
GROUP BY ALL
