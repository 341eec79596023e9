SELECT DISTINCT * EXCLUDE (dump_seq) FROM requests
