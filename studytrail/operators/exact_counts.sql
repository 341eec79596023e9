-- Daily request counts with every request counted once.
SELECT user_id, course_id, timestamp_day, count(id) AS requests
FROM {{distinct_requests}}
WHERE user_id IS NOT NULL AND course_id IS NOT NULL AND timestamp_day IS NOT NULL
GROUP BY ALL
