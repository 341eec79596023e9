SELECT s.id AS id_section, s.name AS name_section, s.sis_source_id AS sis_source_id_section,
       t.name AS name_term, t.date_start, t.date_end, t.sis_source_id AS sis_source_id_term
FROM course_section_dim s LEFT JOIN enrollment_term_dim t ON t.id = s.enrollment_term_id
