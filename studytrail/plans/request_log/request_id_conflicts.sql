WITH variants AS (
  SELECT * EXCLUDE (dump_seq), min(dump_seq) AS first_seq, max(dump_seq) AS last_seq
  FROM requests
  WHERE id IS NOT NULL
  GROUP BY ALL
)
SELECT id, count(*) AS variants, min(first_seq) AS first_dump_seq, max(last_seq) AS last_dump_seq,
       list_where(
         ['ts', 'timestamp_day', 'user_id', 'course_id', 'session_id', 'url', 'controller',
          'http_method', 'http_status', 'user_agent', 'remote_ip'],
         [count(DISTINCT [ts]) > 1, count(DISTINCT [timestamp_day]) > 1,
          count(DISTINCT [user_id]) > 1, count(DISTINCT [course_id]) > 1,
          count(DISTINCT [session_id]) > 1, count(DISTINCT [url]) > 1,
          count(DISTINCT [controller]) > 1, count(DISTINCT [http_method]) > 1,
          count(DISTINCT [http_status]) > 1, count(DISTINCT [user_agent]) > 1,
          count(DISTINCT [remote_ip]) > 1]
       ) AS differing_columns
FROM variants
GROUP BY id
HAVING count(*) > 1
