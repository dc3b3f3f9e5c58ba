WITH rows AS (
  SELECT DISTINCT * FROM model_scores WHERE class IN (0.0, 1.0) AND fraud_probability IS NOT NULL
),
counts AS (
  SELECT model_version, CAST(0.05 AS DOUBLE) AS threshold,
         count(*) FILTER (WHERE fraud_probability >= 0.05) AS flagged,
         count(*) FILTER (WHERE fraud_probability >= 0.05 AND class = 1) AS tp,
         count(*) FILTER (WHERE class = 1) AS positives
  FROM rows GROUP BY model_version
  UNION ALL
  SELECT model_version, CAST(0.1 AS DOUBLE) AS threshold,
         count(*) FILTER (WHERE fraud_probability >= 0.1) AS flagged,
         count(*) FILTER (WHERE fraud_probability >= 0.1 AND class = 1) AS tp,
         count(*) FILTER (WHERE class = 1) AS positives
  FROM rows GROUP BY model_version
  UNION ALL
  SELECT model_version, CAST(0.15 AS DOUBLE) AS threshold,
         count(*) FILTER (WHERE fraud_probability >= 0.15) AS flagged,
         count(*) FILTER (WHERE fraud_probability >= 0.15 AND class = 1) AS tp,
         count(*) FILTER (WHERE class = 1) AS positives
  FROM rows GROUP BY model_version
  UNION ALL
  SELECT model_version, CAST(0.2 AS DOUBLE) AS threshold,
         count(*) FILTER (WHERE fraud_probability >= 0.2) AS flagged,
         count(*) FILTER (WHERE fraud_probability >= 0.2 AND class = 1) AS tp,
         count(*) FILTER (WHERE class = 1) AS positives
  FROM rows GROUP BY model_version
  UNION ALL
  SELECT model_version, CAST(0.25 AS DOUBLE) AS threshold,
         count(*) FILTER (WHERE fraud_probability >= 0.25) AS flagged,
         count(*) FILTER (WHERE fraud_probability >= 0.25 AND class = 1) AS tp,
         count(*) FILTER (WHERE class = 1) AS positives
  FROM rows GROUP BY model_version
  UNION ALL
  SELECT model_version, CAST(0.3 AS DOUBLE) AS threshold,
         count(*) FILTER (WHERE fraud_probability >= 0.3) AS flagged,
         count(*) FILTER (WHERE fraud_probability >= 0.3 AND class = 1) AS tp,
         count(*) FILTER (WHERE class = 1) AS positives
  FROM rows GROUP BY model_version
  UNION ALL
  SELECT model_version, CAST(0.35 AS DOUBLE) AS threshold,
         count(*) FILTER (WHERE fraud_probability >= 0.35) AS flagged,
         count(*) FILTER (WHERE fraud_probability >= 0.35 AND class = 1) AS tp,
         count(*) FILTER (WHERE class = 1) AS positives
  FROM rows GROUP BY model_version
  UNION ALL
  SELECT model_version, CAST(0.4 AS DOUBLE) AS threshold,
         count(*) FILTER (WHERE fraud_probability >= 0.4) AS flagged,
         count(*) FILTER (WHERE fraud_probability >= 0.4 AND class = 1) AS tp,
         count(*) FILTER (WHERE class = 1) AS positives
  FROM rows GROUP BY model_version
  UNION ALL
  SELECT model_version, CAST(0.45 AS DOUBLE) AS threshold,
         count(*) FILTER (WHERE fraud_probability >= 0.45) AS flagged,
         count(*) FILTER (WHERE fraud_probability >= 0.45 AND class = 1) AS tp,
         count(*) FILTER (WHERE class = 1) AS positives
  FROM rows GROUP BY model_version
  UNION ALL
  SELECT model_version, CAST(0.5 AS DOUBLE) AS threshold,
         count(*) FILTER (WHERE fraud_probability >= 0.5) AS flagged,
         count(*) FILTER (WHERE fraud_probability >= 0.5 AND class = 1) AS tp,
         count(*) FILTER (WHERE class = 1) AS positives
  FROM rows GROUP BY model_version
  UNION ALL
  SELECT model_version, CAST(0.55 AS DOUBLE) AS threshold,
         count(*) FILTER (WHERE fraud_probability >= 0.55) AS flagged,
         count(*) FILTER (WHERE fraud_probability >= 0.55 AND class = 1) AS tp,
         count(*) FILTER (WHERE class = 1) AS positives
  FROM rows GROUP BY model_version
  UNION ALL
  SELECT model_version, CAST(0.6 AS DOUBLE) AS threshold,
         count(*) FILTER (WHERE fraud_probability >= 0.6) AS flagged,
         count(*) FILTER (WHERE fraud_probability >= 0.6 AND class = 1) AS tp,
         count(*) FILTER (WHERE class = 1) AS positives
  FROM rows GROUP BY model_version
  UNION ALL
  SELECT model_version, CAST(0.65 AS DOUBLE) AS threshold,
         count(*) FILTER (WHERE fraud_probability >= 0.65) AS flagged,
         count(*) FILTER (WHERE fraud_probability >= 0.65 AND class = 1) AS tp,
         count(*) FILTER (WHERE class = 1) AS positives
  FROM rows GROUP BY model_version
  UNION ALL
  SELECT model_version, CAST(0.7 AS DOUBLE) AS threshold,
         count(*) FILTER (WHERE fraud_probability >= 0.7) AS flagged,
         count(*) FILTER (WHERE fraud_probability >= 0.7 AND class = 1) AS tp,
         count(*) FILTER (WHERE class = 1) AS positives
  FROM rows GROUP BY model_version
  UNION ALL
  SELECT model_version, CAST(0.75 AS DOUBLE) AS threshold,
         count(*) FILTER (WHERE fraud_probability >= 0.75) AS flagged,
         count(*) FILTER (WHERE fraud_probability >= 0.75 AND class = 1) AS tp,
         count(*) FILTER (WHERE class = 1) AS positives
  FROM rows GROUP BY model_version
  UNION ALL
  SELECT model_version, CAST(0.8 AS DOUBLE) AS threshold,
         count(*) FILTER (WHERE fraud_probability >= 0.8) AS flagged,
         count(*) FILTER (WHERE fraud_probability >= 0.8 AND class = 1) AS tp,
         count(*) FILTER (WHERE class = 1) AS positives
  FROM rows GROUP BY model_version
  UNION ALL
  SELECT model_version, CAST(0.85 AS DOUBLE) AS threshold,
         count(*) FILTER (WHERE fraud_probability >= 0.85) AS flagged,
         count(*) FILTER (WHERE fraud_probability >= 0.85 AND class = 1) AS tp,
         count(*) FILTER (WHERE class = 1) AS positives
  FROM rows GROUP BY model_version
  UNION ALL
  SELECT model_version, CAST(0.9 AS DOUBLE) AS threshold,
         count(*) FILTER (WHERE fraud_probability >= 0.9) AS flagged,
         count(*) FILTER (WHERE fraud_probability >= 0.9 AND class = 1) AS tp,
         count(*) FILTER (WHERE class = 1) AS positives
  FROM rows GROUP BY model_version
  UNION ALL
  SELECT model_version, CAST(0.95 AS DOUBLE) AS threshold,
         count(*) FILTER (WHERE fraud_probability >= 0.95) AS flagged,
         count(*) FILTER (WHERE fraud_probability >= 0.95 AND class = 1) AS tp,
         count(*) FILTER (WHERE class = 1) AS positives
  FROM rows GROUP BY model_version
)
SELECT model_version, threshold, flagged, tp, flagged - tp AS fp,
       CASE WHEN flagged > 0 THEN 100.0 * tp / flagged END AS precision_pct,
       CASE WHEN positives > 0 THEN 100.0 * tp / positives END AS recall_pct
FROM counts
