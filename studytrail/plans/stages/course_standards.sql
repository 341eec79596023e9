SELECT id AS course_id, account_id, term.sis_term_id AS sis_term_id, entry.id AS standard_id,
       entry.title AS title
FROM (SELECT *, unnest(if(len(grading_standards) > 0, grading_standards, [NULL])) AS entry
      FROM courses)
