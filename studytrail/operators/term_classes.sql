SELECT DISTINCT user_id, course_id
FROM {{term_enrollments}}
WHERE user_id IS NOT NULL AND course_id IS NOT NULL
