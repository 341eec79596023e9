WITH taken AS (
  SELECT course_id, ts::DATE AS day, user_id FROM {{distinct_requests}}
  WHERE course_id IS NOT NULL AND ts IS NOT NULL
), calendar AS (
  SELECT DISTINCT course_id, day + unnest([0, 1, 2, 3, 4, 5, 6]) AS activity_date FROM taken
)
SELECT c.course_id, activity_date, count(*) FILTER (day = activity_date) AS requests,
       count(DISTINCT user_id) FILTER (day = activity_date) AS users,
       count(*) FILTER (day > activity_date - 7) / 7 AS mean_7d,
       count(*) FILTER (day = activity_date) - count(*) FILTER (day = activity_date - 7)
         AS week_change
FROM calendar c
JOIN taken t ON t.course_id = c.course_id AND day BETWEEN activity_date - 7 AND activity_date
WHERE activity_date <= (SELECT max(day) FROM taken)
GROUP BY ALL
