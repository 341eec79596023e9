WITH dated AS (
  SELECT user_id, course_id, TRY_CAST(timestamp_day AS DATE) AS day
  FROM {{distinct_requests}}
  WHERE id IS NOT NULL AND user_id IS NOT NULL AND course_id IS NOT NULL
    AND regexp_full_match(timestamp_day, '\d{4}-\d\d-\d\d') AND timestamp_day >= '0001'
)
SELECT t.id AS term_id, user_id, course_id, t.sis_source_id AS sis_term_id, count(*) AS requests,
       count(DISTINCT day) AS active_days, min(day) AS first_day, max(day) AS last_day
FROM dated
JOIN enrollment_term_dim t
  ON day >= t.date_start::DATE AND day <= coalesce(t.date_end::DATE, 'infinity')
GROUP BY ALL
