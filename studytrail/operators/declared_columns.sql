WITH documents AS (
  SELECT schema_version, TRY_CAST(schema_json AS JSON) AS document FROM schema_catalog
), tables AS (
  SELECT schema_version, member.key AS table_name, member.value -> '$.columns[*]' AS entries
  FROM documents, json_each(document) AS member
  WHERE json_type(document) = 'OBJECT'
), entries AS (
  SELECT schema_version, table_name, generate_subscripts(entries, 1) AS ordinal,
         unnest(entries) AS entry
  FROM tables
)
SELECT schema_version, table_name, ordinal::INT AS ordinal, entry ->> '$.name' AS column_name,
       entry ->> '$.type' AS declared_type
FROM entries
