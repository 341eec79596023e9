SELECT file_name, line_no, table_name, dump_seq, value FROM {{checked_lines}} WHERE reason IS NULL
