SELECT sis_id, document ->> '$.id' AS user_id, document ->> '$.avatar_url' AS avatar_url,
       subject IS NOT NULL AS has_profile,
       regexp_matches(avatar_url, 'dotted_pic\.png|avatar-50\.png|\.beta\.') AS needs_avatar
FROM (SELECT DISTINCT sis_id FROM roster WHERE sis_id <> '')
LEFT JOIN {{latest_responses}} ON kind = 'profile' AND http_status = 200 AND subject = sis_id
