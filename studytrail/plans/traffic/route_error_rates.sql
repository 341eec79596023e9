SELECT array_to_string(
         [CASE WHEN regexp_full_match(part, '[0-9]+') THEN ':id' ELSE part END
          FOR part IN string_split(regexp_extract(url, '^[^?#]*'), '/')], '/'
       ) AS route,
       http_method, count(*) AS requests, count(DISTINCT user_id) AS users,
       count(*) FILTER (http_status BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (http_status BETWEEN 500 AND 599) AS server_errors,
       count(*) FILTER (http_status BETWEEN 400 AND 599) / count(*) AS error_share
FROM {{distinct_requests}}
WHERE url IS NOT NULL AND http_method IS NOT NULL
GROUP BY 1, 2
