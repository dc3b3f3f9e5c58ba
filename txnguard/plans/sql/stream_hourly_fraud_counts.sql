-- Arrivals per event-time hour (capture start + time.long seconds).
WITH r AS (
  SELECT 1709510400 + time.long AS s, class FROM card_txns WHERE time.long IS NOT NULL
)
SELECT make_timestamp((s - s % 3600) * 1000000) AS window_start,
       make_timestamp((s - s % 3600 + 3600) * 1000000) AS window_end,
       count(*) AS n, count(*) FILTER (WHERE class = 1) AS frauds,
       count(*) FILTER (WHERE class IS NULL) AS unlabeled
FROM r GROUP BY ALL
