WITH written AS (
  SELECT id::VARCHAR AS id, local_id::VARCHAR AS local_id, user_id::VARCHAR AS user_id, sis_user_id,
         unique_name, last_request_at, last_login_at, current_login_at, NULL::INT AS last_dump_seq
  FROM pseudonym_dim
  UNION ALL
  SELECT id, value['local_id'], value['user_id'], value['sis_user_id'], value['unique_name'],
         value['last_request_at']::TIMESTAMP, value['last_login_at']::TIMESTAMP,
         value['current_login_at']::TIMESTAMP, dump_seq
  FROM {{dump_pictures}}
  WHERE table_name = 'pseudonym_dim'
)
SELECT *,
       coalesce(last_dump_seq = (
         SELECT max(dump_seq) FROM {{good_lines}} WHERE table_name = 'pseudonym_dim'
       ), false) AS in_latest_dump
FROM written
QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_dump_seq DESC NULLS LAST) = 1
