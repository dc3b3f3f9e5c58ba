WITH stored AS (SELECT DISTINCT txn_id, ingested_at, merchant_id FROM card_txns),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) AS rn FROM stored
),
cur AS (SELECT txn_id, merchant_id FROM ranked WHERE rn = 1),
scored AS (
  SELECT DISTINCT * FROM model_scores
  WHERE class IN (0.0, 1.0) AND prediction IN (0.0, 1.0)
),
cells AS (
  SELECT s.model_version, c.merchant_id,
         count(*) FILTER (WHERE s.class = 1 AND s.prediction = 1) AS tp,
         count(*) FILTER (WHERE s.class = 0 AND s.prediction = 1) AS fp,
         count(*) FILTER (WHERE s.class = 1 AND s.prediction = 0) AS fn,
         count(*) FILTER (WHERE s.class = 0 AND s.prediction = 0) AS tn
  FROM scored s JOIN cur c USING (txn_id)
  GROUP BY s.model_version, c.merchant_id
)
SELECT model_version, merchant_id, tp + fp + fn + tn AS n, tp + fn AS frauds, tp AS detected, fp AS false_alarms,
       CASE WHEN tp + fn > 0 THEN 100.0 * tp / (tp + fn) END AS detection_rate_pct,
       CASE WHEN fp + tn > 0 THEN 100.0 * fp / (fp + tn) END AS false_positive_rate_pct
FROM cells
