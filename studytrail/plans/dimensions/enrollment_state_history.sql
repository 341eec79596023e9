WITH steps AS (
  SELECT dump_seq, row_number() OVER (ORDER BY dump_seq) AS step
  FROM (SELECT DISTINCT dump_seq FROM {{good_lines}} WHERE table_name = 'enrollment_dim')
), sightings AS (
  SELECT id::VARCHAR AS id, 0 AS step, workflow_state,
         course_section_id::VARCHAR AS course_section_id
  FROM enrollment_dim
  UNION ALL
  SELECT id, step, value['workflow_state'], value['course_section_id']
  FROM {{dump_pictures}} JOIN steps USING (dump_seq)
  WHERE table_name = 'enrollment_dim'
), islands AS (
  SELECT *, step - row_number() OVER (
    PARTITION BY id, workflow_state, course_section_id ORDER BY step
  ) AS island
  FROM sightings
), runs AS (
  SELECT id, workflow_state, course_section_id, island, min(step) AS first_step,
         max(step) AS last_step
  FROM islands
  GROUP BY ALL
)
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY first_step))::INT AS version,
       workflow_state, course_section_id, f.dump_seq AS valid_from_seq, t.dump_seq AS valid_to_seq
FROM runs
LEFT JOIN steps f ON f.step = first_step
LEFT JOIN steps t ON t.step = last_step + 1
