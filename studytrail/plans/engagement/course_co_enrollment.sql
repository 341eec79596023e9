WITH classes AS (
  SELECT *, count(*) OVER (PARTITION BY course_id) AS students FROM {{term_classes}}
)
SELECT a.course_id AS course_a, b.course_id AS course_b, count(*) AS shared_students,
       a.students AS students_a, b.students AS students_b,
       count(*) / least(a.students, b.students) AS overlap
FROM classes a JOIN classes b ON a.user_id = b.user_id AND a.course_id < b.course_id
GROUP BY a.course_id, b.course_id, a.students, b.students
