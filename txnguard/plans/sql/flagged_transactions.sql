WITH flagged AS (SELECT DISTINCT * FROM model_scores WHERE prediction = 1.0),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY model_version, txn_id ORDER BY scored_at DESC) AS rn FROM flagged
)
SELECT model_version, txn_id, amount, fraud_probability,
       CASE WHEN class = 1.0 THEN 'detected' WHEN class = 0.0 THEN 'false_alarm' ELSE 'unknown' END AS outcome
FROM ranked WHERE rn = 1
