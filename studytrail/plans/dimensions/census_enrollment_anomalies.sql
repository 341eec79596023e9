SELECT e.id AS enrollment_id, e.user_id, e.course_section_id, e.type, e.course_id,
       list_where(
         ['term_ended', 'repeated', 'other_course'],
         [(t.date_end < TIMESTAMP '2022-11-14') IS TRUE,
          EXISTS (FROM enrollment_dim o
                  WHERE o.workflow_state = 'active' AND o.id < e.id AND o.user_id = e.user_id
                    AND o.course_section_id = e.course_section_id
                    AND o.type IS NOT DISTINCT FROM e.type),
          (e.course_id <> s.course_id) IS TRUE]
       ) AS anomalies
FROM enrollment_dim e
LEFT JOIN course_section_dim s ON s.id = e.course_section_id
LEFT JOIN enrollment_term_dim t ON t.id = s.enrollment_term_id
WHERE e.workflow_state = 'active' AND len(anomalies) > 0
