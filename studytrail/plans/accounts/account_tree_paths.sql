WITH steps AS {{ancestry}}
SELECT account_id,
       CASE WHEN next_id IS NULL THEN 'rooted'
            WHEN list_contains(path, next_id) THEN 'cyclic' ELSE 'orphaned' END AS status,
       ancestor_id AS top_account_id, distance AS depth, path,
       (SELECT count(*) - 1 FROM steps b WHERE b.ancestor_id = s.account_id) AS descendants
FROM steps s
QUALIFY distance = max(distance) OVER (PARTITION BY account_id)
