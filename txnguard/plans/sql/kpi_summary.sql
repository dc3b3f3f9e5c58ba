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
SELECT model_version, tp + fp + fn + tn AS n, tp + fn AS frauds, tp + fp AS flagged, tp, fp, fn, tn,
       CASE WHEN tp + fp + fn + tn > 0 THEN 100.0 * (tp + tn) / (tp + fp + fn + tn) END AS accuracy_pct,
       CASE WHEN tp + fn > 0 THEN 100.0 * tp / (tp + fn) END AS detection_rate_pct,
       CASE WHEN fp + tn > 0 THEN 100.0 * fp / (fp + tn) END AS false_positive_rate_pct
FROM cells
