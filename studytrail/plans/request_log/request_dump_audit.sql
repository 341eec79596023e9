WITH deliveries AS (
  SELECT *, count(*) AS copies FROM requests GROUP BY ALL
), marked AS (
  SELECT *, user_id IS NULL OR course_id IS NULL OR timestamp_day IS NULL AS lacks_key,
         min(dump_seq) OVER (
           PARTITION BY id, ts, timestamp_day, user_id, course_id, session_id, url, controller,
                        http_method, http_status, user_agent, remote_ip
         ) AS first_dump_seq
  FROM deliveries
)
SELECT dump_seq, sum(copies)::BIGINT AS n_rows, count(*) AS n_distinct,
       count(*) FILTER (first_dump_seq < dump_seq) AS n_redelivered,
       count(*) FILTER (lacks_key) AS n_null_key, count(*) FILTER (id IS NULL) AS n_null_id,
       count(DISTINCT (user_id, course_id, timestamp_day)) FILTER (NOT lacks_key) AS summary_rows,
       min(timestamp_day) AS first_day, max(timestamp_day) AS last_day
FROM marked
GROUP BY dump_seq
