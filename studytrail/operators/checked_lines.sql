-- Each record of dump_lines with the reason why it is bad, if any, and "value": a map from column
-- name to the typed value in a canonical text form.
WITH records AS (
  SELECT *,
         regexp_full_match(raw_line || chr(9), '(("([^"]|"")*"|[^"\t][^\t]*|)\t)*') AS well_quoted,
         regexp_extract_all(raw_line || chr(9), '("(?:[^"]|"")*"|[^"\t][^\t]*|)\t', 1) AS fields
  FROM dump_lines
  WHERE raw_line <> ''
), unquoted AS (
  SELECT file_name, line_no, ordinal, column_name, loaded_type,
         CASE WHEN starts_with(fields[ordinal], '"')
              THEN replace(fields[ordinal][2:-2], '""', '"') ELSE fields[ordinal] END AS spelled
  FROM records JOIN {{current_columns}} USING (table_name)
), texts AS (
  SELECT *,
         CASE WHEN spelled NOT IN (
           '', '\N', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
           '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
         ) THEN spelled END AS content
  FROM unquoted
), typed AS (
  SELECT *,
         CASE WHEN loaded_type = 'string' THEN content
              WHEN loaded_type = 'boolean' AND lower(content) IN ('true', 'false')
              THEN lower(content)
              WHEN loaded_type = 'bigint' AND regexp_full_match(content, '[+-]?\d+')
              THEN TRY_CAST(content AS BIGINT)::VARCHAR
              WHEN loaded_type = 'timestamp_ntz' AND content >= '0001' AND regexp_full_match(
                content, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
              ) THEN strftime(TRY_CAST(content AS TIMESTAMP), '%Y-%m-%d %H:%M:%S.%f')
         END AS canonical
  FROM texts
), decoded AS (
  SELECT file_name, line_no, count(*) AS width,
         arg_min(column_name, ordinal)
           FILTER (content IS NOT NULL AND canonical IS NULL) AS misfit,
         map_from_entries(list({'key': column_name, 'value': canonical})) AS value
  FROM typed
  GROUP BY ALL
)
SELECT file_name, line_no, table_name, dump_seq, raw_line, value, len(fields) < width AS is_short,
       CASE WHEN width IS NULL THEN 'unknown_table'
            WHEN NOT well_quoted THEN 'broken_quoting'
            WHEN len(fields) > width THEN 'too_many_fields'
            WHEN misfit IS NOT NULL THEN 'bad_value' END AS reason,
       CASE WHEN reason = 'bad_value' THEN misfit END AS column_name
FROM records LEFT JOIN decoded USING (file_name, line_no)
