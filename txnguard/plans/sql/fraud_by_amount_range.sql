WITH scored AS (
  SELECT DISTINCT * FROM model_scores
  WHERE class IN (0.0, 1.0) AND prediction IN (0.0, 1.0)
),
banded AS (
  SELECT *, CASE WHEN amount IS NULL THEN NULL
                 WHEN amount < 10 THEN 'under 10'
                 WHEN amount < 50 THEN '[10, 50)'
                 WHEN amount < 100 THEN '[50, 100)'
                 WHEN amount < 250 THEN '[100, 250)'
                 ELSE '250 and over' END AS band
  FROM scored
)
SELECT model_version, band, count(*) AS n,
       count(*) FILTER (WHERE class = 1) AS frauds,
       count(*) FILTER (WHERE class = 1 AND prediction = 1) AS detected,
       count(*) FILTER (WHERE class = 0 AND prediction = 1) AS false_alarms
FROM banded GROUP BY model_version, band
