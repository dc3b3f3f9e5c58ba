WITH scored AS (
  SELECT DISTINCT * FROM model_scores
  WHERE class IN (0.0, 1.0) AND prediction IN (0.0, 1.0)
),
cells AS (
  SELECT model_version,
         count(*) FILTER (WHERE class = 1 AND prediction = 1) AS tp,
         count(*) FILTER (WHERE class = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE class = 1 AND prediction = 0) AS fn,
         count(*) FILTER (WHERE class = 0 AND prediction = 0) AS tn
  FROM scored GROUP BY model_version
)
SELECT model_version, 1.0 AS actual, 1.0 AS predicted, tp AS n FROM cells
UNION ALL SELECT model_version, 0.0, 1.0, fp FROM cells
UNION ALL SELECT model_version, 1.0, 0.0, fn FROM cells
UNION ALL SELECT model_version, 0.0, 0.0, tn FROM cells
