-- Landing delay per event date (event time = capture start + time.long seconds).
WITH r AS (
  SELECT CAST(make_timestamp(1709510400000000 + time.long * 1000000) AS DATE) AS event_date,
         (epoch_us(ingested_at) - (1709510400000000 + time.long * 1000000)) / 1e6 AS delay
  FROM card_txns WHERE time.long IS NOT NULL
)
SELECT event_date, count(*) AS n, count(*) FILTER (WHERE delay > 3600) AS late,
       count(*) FILTER (WHERE delay > 86400) AS very_late, max(delay) AS max_delay_s
FROM r GROUP BY event_date
