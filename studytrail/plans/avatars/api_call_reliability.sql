SELECT fetched_at::DATE AS call_date, kind, count(*) AS calls,
       count(*) FILTER (http_status IS NULL) AS timeouts,
       count(*) FILTER (http_status = 429) AS throttled,
       count(*) FILTER (http_status >= 500) AS server_errors,
       count(*) FILTER (
         (http_status IS NULL OR http_status = 429 OR http_status >= 500)
         AND response_id IN (SELECT response_id FROM {{latest_responses}})
       ) AS unresolved
FROM api_responses
GROUP BY ALL
