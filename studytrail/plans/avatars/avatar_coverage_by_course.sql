WITH profiles AS (
  SELECT subject, NOT regexp_matches(
    document ->> '$.avatar_url', 'dotted_pic\.png|avatar-50\.png|\.beta\.'
  ) AS is_picture
  FROM {{latest_responses}}
  WHERE kind = 'profile' AND http_status = 200
), students AS (
  SELECT course_id, user_id, bool_or(is_picture) AS has_picture
  FROM {{term_classes}}
  LEFT JOIN pseudonym_dim USING (user_id)
  LEFT JOIN profiles ON subject = sis_user_id
  GROUP BY ALL
)
SELECT course_id, count(*) AS students, count(*) FILTER (has_picture) AS with_picture,
       count(*) FILTER (NOT has_picture) AS with_placeholder,
       count(*) FILTER (has_picture IS NULL) AS without_profile,
       with_picture / count(*) AS picture_share
FROM students
GROUP BY course_id
