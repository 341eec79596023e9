-- Daily request counts after merging all dumps by the established rule.
WITH batches AS (
  SELECT user_id, course_id, timestamp_day, dump_seq, count(id) AS requests
  FROM (SELECT DISTINCT * FROM requests)
  WHERE user_id IS NOT NULL AND course_id IS NOT NULL AND timestamp_day IS NOT NULL
  GROUP BY ALL
)
SELECT user_id, course_id, timestamp_day,
       list_reduce(
         list(requests ORDER BY dump_seq), lambda a, b: CASE WHEN a = b THEN a ELSE a + b END
       ) AS requests
FROM batches
GROUP BY user_id, course_id, timestamp_day
