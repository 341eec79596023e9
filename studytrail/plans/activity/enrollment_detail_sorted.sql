SELECT e.user_id::VARCHAR AS user_id, e.type, e.course_section_id::VARCHAR AS course_section_id,
       e.course_id::VARCHAR AS course_id, s.name AS name_section,
       s.sis_source_id AS sis_source_id_section, t.name AS name_term, t.date_start, t.date_end,
       t.sis_source_id AS sis_source_id_term, p.sis_user_id, u.name, u.sortable_name, p.unique_name,
       p.last_request_at, p.last_login_at, p.current_login_at, e.last_activity_at,
       rank() OVER (ORDER BY u.sortable_name NULLS LAST, s.sis_source_id NULLS LAST) AS sort_rank
FROM enrollment_dim e
LEFT JOIN course_section_dim s ON s.id = e.course_section_id
LEFT JOIN enrollment_term_dim t ON t.id = s.enrollment_term_id
LEFT JOIN (user_dim u JOIN pseudonym_dim p ON p.user_id = u.id) ON u.id = e.user_id
WHERE e.workflow_state = 'active'
