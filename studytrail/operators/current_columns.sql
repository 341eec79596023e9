SELECT * EXCLUDE (schema_version),
       CASE WHEN declared_type = 'boolean' THEN 'boolean'
            WHEN declared_type IN ('timestamp', 'datetime') THEN 'timestamp_ntz'
            WHEN declared_type = 'int' THEN 'bigint'
            ELSE 'string' END AS loaded_type
FROM {{declared_columns}}
WHERE schema_version = (SELECT max(schema_version) FROM schema_catalog)
