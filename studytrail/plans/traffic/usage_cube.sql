SELECT grouping(sis_term_id, account_id, controller)::INT AS rollup_code, sis_term_id, account_id,
       controller, count(*) AS requests, count(DISTINCT user_id) AS users
FROM {{distinct_requests}}
LEFT JOIN (SELECT id AS course_id, term.sis_term_id, account_id FROM courses) USING (course_id)
GROUP BY CUBE (sis_term_id, account_id, controller)
HAVING count(*) > 0
