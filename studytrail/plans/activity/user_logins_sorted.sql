SELECT p.id::VARCHAR AS login_id, u.id::VARCHAR AS user_id, p.sis_user_id, u.name, u.sortable_name,
       p.unique_name, p.last_request_at, p.last_login_at, p.current_login_at,
       rank() OVER (ORDER BY u.id::VARCHAR) AS sort_rank
FROM user_dim u JOIN pseudonym_dim p ON p.user_id = u.id
