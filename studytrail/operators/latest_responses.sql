SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document
FROM api_responses
QUALIFY row_number() OVER (
  PARTITION BY kind, subject ORDER BY fetched_at DESC, response_id DESC
) = 1
