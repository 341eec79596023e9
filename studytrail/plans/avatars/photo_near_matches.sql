WITH photos AS (
  SELECT subject AS file_name FROM {{latest_responses}} WHERE kind = 'photo' AND http_status < 400
), missing AS (
  SELECT DISTINCT sis_id FROM roster
  WHERE sis_id <> '' AND sis_id || '.jpg' NOT IN (FROM photos)
), kinds(preference, extension, content_type) AS (
  VALUES (1, 'jpg', 'image/jpeg'), (2, 'jpeg', 'image/jpeg'), (3, 'png', 'image/png'),
         (4, 'gif', 'image/gif')
)
SELECT sis_id, first(file_name ORDER BY preference, file_name) AS file_name,
       first(content_type ORDER BY preference) AS content_type, count(*) AS candidates
FROM missing, kinds, photos
WHERE translate(file_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    = translate(trim(sis_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
      || '.' || extension
GROUP BY sis_id
