WITH stored AS (SELECT DISTINCT * FROM card_txns),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) AS rn FROM stored
),
cur AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1),
rows AS (SELECT DISTINCT * FROM model_scores WHERE prediction IN (0.0, 1.0)),
joined AS (
  SELECT r.*, CAST(cur.class AS DOUBLE) AS y FROM rows r JOIN cur USING (txn_id) WHERE cur.class IS NOT NULL
),
cells AS (
  SELECT model_version, count(*) AS n,
         count(*) FILTER (WHERE class IS NULL OR class <> y) AS changed,
         count(*) FILTER (WHERE y = 1 AND prediction = 1) AS tp,
         count(*) FILTER (WHERE y = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE y = 1 AND prediction = 0) AS fn,
         count(*) FILTER (WHERE y = 0 AND prediction = 0) AS tn
  FROM joined GROUP BY model_version
)
SELECT model_version, n, changed, tp, fp, fn, tn,
       CASE WHEN tp + fp > 0 THEN 100.0 * tp / (tp + fp) END AS precision_pct,
       CASE WHEN tp + fn > 0 THEN 100.0 * tp / (tp + fn) END AS recall_pct
FROM cells
