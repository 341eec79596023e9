WITH students AS (
  SELECT c.user_id, c.course_id, count(r.user_id) AS requests,
         count(DISTINCT ts::DATE) AS active_days, max(ts) AS last_seen_at
  FROM {{term_classes}} c
  LEFT JOIN {{distinct_requests}} r ON r.user_id = c.user_id AND r.course_id = c.course_id
  GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY course_id) AS class_size,
       rank() OVER (PARTITION BY course_id ORDER BY requests DESC) AS class_rank,
       median(requests::DOUBLE) OVER (PARTITION BY course_id) AS class_median
FROM students
