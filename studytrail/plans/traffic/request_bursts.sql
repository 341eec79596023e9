WITH rates AS (
  SELECT user_id, ts, count(*) OVER (
    PARTITION BY user_id ORDER BY epoch_us(ts) RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW
  ) AS rate
  FROM {{distinct_requests}}
  WHERE user_id IS NOT NULL AND ts IS NOT NULL
)
SELECT user_id, ts::DATE AS activity_date, max(rate) AS peak_rate,
       first(ts ORDER BY rate DESC, ts) AS peak_at, count(*) AS burst_requests
FROM rates
WHERE rate >= 30
GROUP BY ALL
