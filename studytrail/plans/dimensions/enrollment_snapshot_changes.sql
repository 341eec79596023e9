WITH newest AS (
  SELECT max(dump_seq) AS dump_seq FROM {{good_lines}} WHERE table_name = 'enrollment_dim'
), dumped AS (
  SELECT id, value FROM {{dump_pictures}} JOIN newest USING (dump_seq)
  WHERE table_name = 'enrollment_dim'
), stored AS (
  SELECT id::VARCHAR AS id,
         MAP {
           'local_id': local_id::VARCHAR, 'course_section_id': course_section_id::VARCHAR,
           'role_id': role_id::VARCHAR, 'type': type, 'workflow_state': workflow_state,
           'course_id': course_id::VARCHAR, 'user_id': user_id::VARCHAR,
           'last_activity_at': strftime(last_activity_at, '%Y-%m-%d %H:%M:%S.%f')
         } AS value
  FROM enrollment_dim
), compared AS (
  SELECT id,
         CASE WHEN s.id IS NULL THEN 'insert' WHEN d.id IS NULL THEN 'delete' ELSE 'update' END
           AS change,
         CASE WHEN change = 'update'
              THEN [k FOR k IN map_keys(s.value) IF s.value[k] IS DISTINCT FROM d.value[k]]
              ELSE [] END AS changed_columns,
         s.value['workflow_state'] AS old_state, d.value['workflow_state'] AS new_state
  FROM stored s FULL JOIN dumped d USING (id)
)
SELECT * FROM compared
WHERE (change <> 'update' OR len(changed_columns) > 0)
  AND (SELECT dump_seq FROM newest) IS NOT NULL
