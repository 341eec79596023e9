WITH named AS (
  SELECT * FROM {{declared_columns}}
  WHERE column_name IS NOT NULL
  QUALIFY ordinal = min(ordinal) OVER (PARTITION BY schema_version, table_name, column_name)
), steps AS (
  SELECT schema_version, lag(schema_version) OVER (ORDER BY schema_version) AS previous
  FROM schema_catalog
  QUALIFY previous IS NOT NULL
), older AS (
  SELECT s.schema_version, table_name, column_name, ordinal AS old_ordinal,
         declared_type AS old_type
  FROM steps s JOIN named n ON n.schema_version = s.previous
), newer AS (
  SELECT schema_version, table_name, column_name, ordinal AS new_ordinal, declared_type AS new_type
  FROM steps JOIN named USING (schema_version)
)
SELECT schema_version, table_name, column_name,
       CASE WHEN old_ordinal IS NULL THEN 'added'
            WHEN new_ordinal IS NULL THEN 'removed'
            WHEN old_type IS DISTINCT FROM new_type THEN 'retyped'
            WHEN old_ordinal <> new_ordinal THEN 'moved' END AS change,
       old_ordinal, new_ordinal, old_type, new_type
FROM older FULL JOIN newer USING (schema_version, table_name, column_name)
WHERE change IS NOT NULL
