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
SELECT model_version, 'Accuracy' AS metric,
       CASE WHEN tp + fp + fn + tn > 0 THEN 100.0 * (tp + tn) / (tp + fp + fn + tn) END AS value FROM cells
UNION ALL SELECT model_version, 'Total Transactions Processed', CAST(tp + fp + fn + tn AS DOUBLE) FROM cells
UNION ALL SELECT model_version, 'Actual Frauds in Test Set', CAST(tp + fn AS DOUBLE) FROM cells
UNION ALL SELECT model_version, 'Frauds Correctly Detected', CAST(tp AS DOUBLE) FROM cells
UNION ALL SELECT model_version, 'Precision_Estimate', CASE WHEN tp > 0 THEN 100.0 * tp / (tp + fp) ELSE 0.0 END FROM cells
UNION ALL SELECT model_version, 'Recall_Estimate', CASE WHEN tp > 0 THEN 100.0 * tp / (tp + fn) ELSE 0.0 END FROM cells
