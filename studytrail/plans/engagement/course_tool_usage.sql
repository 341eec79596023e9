WITH taken AS {{distinct_requests}}, top_tools AS (
  SELECT course_id, first(controller ORDER BY n DESC, controller) AS top_tool
  FROM (SELECT course_id, controller, count(*) AS n FROM taken
        WHERE controller IS NOT NULL GROUP BY ALL)
  GROUP BY course_id
)
SELECT c.id AS course_id,
       count(*) FILTER (controller IN ('modules', 'pages', 'files')) AS content_requests,
       count(*) FILTER (controller IN ('assignments', 'submissions', 'quizzes', 'grades'))
         AS assessment_requests,
       count(*) FILTER (controller IN ('discussions', 'announcements')) AS communication_requests,
       count(r.course_id) - content_requests - assessment_requests - communication_requests
         AS other_requests,
       count(DISTINCT user_id) FILTER (http_method IN ('POST', 'PUT', 'DELETE')) AS contributors,
       top_tool
FROM courses c
LEFT JOIN taken r ON r.course_id = c.id
LEFT JOIN top_tools t ON t.course_id = c.id
GROUP BY c.id, top_tool
