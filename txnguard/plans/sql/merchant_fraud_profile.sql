WITH stored AS (SELECT DISTINCT txn_id, ingested_at, merchant_id, class, amount FROM card_txns),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) AS rn FROM stored
),
cur AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1),
counts AS (
  SELECT merchant_id, count(*) AS n,
         count(*) FILTER (WHERE class IN (0, 1)) AS labeled,
         count(*) FILTER (WHERE class = 1) AS frauds,
         count(*) FILTER (WHERE amount < 0) AS refunds,
         avg(amount) FILTER (WHERE amount IS NOT NULL AND CAST(amount AS VARCHAR) NOT IN ('nan', '-nan')) AS avg_amount,
         max(amount) FILTER (WHERE amount IS NOT NULL AND CAST(amount AS VARCHAR) NOT IN ('nan', '-nan')) AS max_amount
  FROM cur GROUP BY merchant_id
)
SELECT merchant_id, n, labeled, frauds,
       CASE WHEN labeled > 0 THEN 100.0 * frauds / labeled END AS fraud_rate_pct,
       refunds, avg_amount, max_amount
FROM counts
