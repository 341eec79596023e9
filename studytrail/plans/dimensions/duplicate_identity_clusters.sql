WITH RECURSIVE identifiers AS (
  SELECT user_id, 'sis' AS kind, trim(sis_user_id, ' ') AS identifier FROM pseudonym_dim
  UNION
  SELECT user_id, 'login',
         translate(trim(unique_name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                   'abcdefghijklmnopqrstuvwxyz')
  FROM pseudonym_dim
), links AS (
  SELECT a.user_id, b.user_id AS other
  FROM identifiers a JOIN identifiers b USING (kind, identifier)
  WHERE identifier <> '' AND a.user_id <> b.user_id
), reached(user_id, other) AS (
  SELECT user_id, user_id FROM pseudonym_dim WHERE user_id IS NOT NULL
  UNION
  SELECT r.user_id, l.other FROM reached r JOIN links l ON l.user_id = r.other
)
SELECT user_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY user_id
