-- ln(amount) for positive amounts, else 0.0; NaN stays NaN.
SELECT txn_id, ingested_at, amount,
       CASE WHEN (CAST(amount AS VARCHAR) IN ('nan', '-nan')) THEN amount WHEN amount > 0 THEN ln(amount) ELSE 0.0 END AS amount_log
FROM card_txns
