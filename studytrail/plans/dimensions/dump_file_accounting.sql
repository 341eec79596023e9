SELECT l.table_name, l.dump_seq, file_name, count(*) AS n_lines,
       count(c.raw_line) FILTER (reason IS NULL) AS n_good,
       count(*) FILTER (reason IS NULL AND is_short) AS n_short, count(reason) AS n_bad,
       count(*) FILTER (coalesce(l.raw_line, '') = '') AS n_blank
FROM dump_lines l LEFT JOIN {{checked_lines}} c USING (file_name, line_no)
GROUP BY ALL
