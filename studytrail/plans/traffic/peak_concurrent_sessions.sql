WITH spans AS (
  SELECT ts::DATE AS activity_date, session_id, min(ts) AS opened, max(ts) AS closed
  FROM requests
  WHERE session_id IS NOT NULL AND ts IS NOT NULL
  GROUP BY ALL
), levels AS (
  SELECT a.activity_date, a.session_id, a.opened, count(*) AS n
  FROM spans a
  JOIN spans b ON a.activity_date = b.activity_date AND a.opened BETWEEN b.opened AND b.closed
  GROUP BY ALL
)
SELECT activity_date, count(*) AS sessions, max(n) AS peak_sessions,
       first(opened ORDER BY n DESC, opened) AS peak_at
FROM levels
GROUP BY activity_date
