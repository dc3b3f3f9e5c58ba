WITH rows AS (
  SELECT DISTINCT * FROM model_scores
  WHERE class IN (0.0, 1.0) AND fraud_probability >= 0 AND fraud_probability <= 1
    AND NOT (CAST(fraud_probability AS VARCHAR) IN ('nan', '-nan'))
)
SELECT model_version, CAST(least(floor(10 * fraud_probability), 9) AS INTEGER) AS bucket,
       count(*) AS n, count(*) FILTER (WHERE class = 1) AS frauds,
       avg(fraud_probability) AS mean_probability,
       count(*) FILTER (WHERE class = 1) / count(*) AS fraud_rate
FROM rows GROUP BY ALL
