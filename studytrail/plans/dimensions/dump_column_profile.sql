SELECT table_name, dump_seq, ordinal, column_name, count(*) AS n_rows,
       count(*) - count(value[column_name]) AS n_null,
       count(DISTINCT value[column_name]) AS n_distinct,
       (max(length(value[column_name])) FILTER (loaded_type = 'string'))::INT AS max_length
FROM {{good_lines}} JOIN {{current_columns}} USING (table_name)
GROUP BY ALL
