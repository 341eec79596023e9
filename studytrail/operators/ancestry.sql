WITH RECURSIVE walk AS (
  SELECT id AS account_id, id AS ancestor_id, parent_account_id AS next_id, 0 AS distance,
         [id] AS path
  FROM accounts
  UNION ALL
  SELECT account_id, a.id, a.parent_account_id, distance + 1, list_prepend(a.id, path)
  FROM walk JOIN accounts a ON a.id = next_id
  WHERE NOT list_contains(path, a.id)
)
SELECT * FROM walk
