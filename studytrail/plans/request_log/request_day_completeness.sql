WITH arrivals AS (
  SELECT timestamp_day, arrived AS dump_seq, count(*) AS new_requests
  FROM (SELECT * EXCLUDE (dump_seq), min(dump_seq) AS arrived FROM requests GROUP BY ALL)
  WHERE timestamp_day IS NOT NULL
  GROUP BY ALL
)
SELECT *,
       (sum(new_requests) OVER (PARTITION BY timestamp_day ORDER BY dump_seq))::BIGINT
         AS known_requests,
       known_requests / sum(new_requests) OVER (PARTITION BY timestamp_day) AS complete_share
FROM arrivals
