SELECT file_name, line_no, table_name, dump_seq, reason, column_name, raw_line
FROM {{checked_lines}}
WHERE reason IS NOT NULL
