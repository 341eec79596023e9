SELECT subject AS user_id, (place - 1)::INT AS pos, item ->> '$.display_name' AS display_name,
       item ->> '$.token' AS token, item ->> '$.url' AS url
FROM (SELECT subject, generate_subscripts(document -> '$[*]', 1) AS place,
             unnest(document -> '$[*]') AS item
      FROM {{latest_responses}}
      WHERE kind = 'avatars')
