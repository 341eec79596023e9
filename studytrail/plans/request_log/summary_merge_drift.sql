SELECT user_id, course_id, timestamp_day, m.requests AS merged_requests,
       e.requests AS exact_requests, m.requests - e.requests AS drift
FROM {{merged_counts}} m JOIN {{exact_counts}} e USING (user_id, course_id, timestamp_day)
WHERE m.requests <> e.requests
