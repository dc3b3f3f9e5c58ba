WITH scored AS (
  SELECT DISTINCT * FROM model_scores
  WHERE class IN (0.0, 1.0) AND prediction IN (0.0, 1.0)
    AND model_version IN ('rf-100x10-b', 'rf-150x12-c')
),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY model_version, txn_id ORDER BY scored_at DESC) AS rn FROM scored
  ) WHERE rn = 1
),
a AS (SELECT txn_id, class, prediction FROM latest WHERE model_version = 'rf-100x10-b'),
b AS (SELECT txn_id, prediction FROM latest WHERE model_version = 'rf-150x12-c'),
pairs AS (SELECT a.txn_id, a.class, a.prediction AS pa, b.prediction AS pb FROM a JOIN b USING (txn_id)),
cells AS (
  SELECT 'rf-100x10-b' AS model_version,
         count(*) FILTER (WHERE class = 1 AND pa = 1) AS tp, count(*) FILTER (WHERE class = 0 AND pa = 1) AS fp,
         count(*) FILTER (WHERE class = 1 AND pa = 0) AS fn, count(*) FILTER (WHERE class = 0 AND pa = 0) AS tn
  FROM pairs
  UNION ALL
  SELECT 'rf-150x12-c',
         count(*) FILTER (WHERE class = 1 AND pb = 1), count(*) FILTER (WHERE class = 0 AND pb = 1),
         count(*) FILTER (WHERE class = 1 AND pb = 0), count(*) FILTER (WHERE class = 0 AND pb = 0)
  FROM pairs
)
SELECT model_version, tp + fp + fn + tn AS n, tp, fp, fn, tn,
       CASE WHEN tp + fn > 0 THEN 100.0 * tp / (tp + fn) END AS detection_rate_pct,
       CASE WHEN fp + tn > 0 THEN 100.0 * fp / (fp + tn) END AS false_positive_rate_pct
FROM cells
