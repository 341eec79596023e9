WITH days AS (
  SELECT DISTINCT user_id, ts::DATE AS day FROM requests
  WHERE user_id IS NOT NULL AND ts IS NOT NULL
)
SELECT activity_date, count(DISTINCT user_id) FILTER (day = activity_date) AS users_1d,
       count(DISTINCT user_id) FILTER (day > activity_date - 7) AS users_7d,
       count(DISTINCT user_id) AS users_28d, users_1d / users_28d AS stickiness
FROM (SELECT DISTINCT day AS activity_date FROM days)
JOIN days ON day BETWEEN activity_date - 27 AND activity_date
GROUP BY activity_date
