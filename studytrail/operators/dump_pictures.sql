-- The line that counts for each table, dump and id.
SELECT table_name, dump_seq, value['id'] AS id, value
FROM {{good_lines}}
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY table_name, dump_seq, id ORDER BY file_name DESC, line_no DESC
) = 1
