SELECT w.ancestor_id AS account_id, count(DISTINCT c.id) AS n_courses,
       count(r.course_id) FILTER (distance = 0) AS direct_requests, count(r.course_id) AS requests,
       count(DISTINCT user_id) AS users
FROM {{ancestry}} w
LEFT JOIN courses c ON c.account_id = w.account_id
LEFT JOIN {{distinct_requests}} r ON r.course_id = c.id
GROUP BY w.ancestor_id
