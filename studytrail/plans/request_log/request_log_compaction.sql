SELECT * EXCLUDE (dump_seq), min(dump_seq) AS first_dump_seq, count(*) AS deliveries
FROM requests
GROUP BY ALL
