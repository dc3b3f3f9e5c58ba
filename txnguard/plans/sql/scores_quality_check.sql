WITH copies AS (
  SELECT run_id, model_version, txn_id, time_seconds, amount, class, prediction, fraud_probability, scored_at,
         count(*) AS c
  FROM model_scores GROUP BY ALL
)
SELECT run_id, model_version, CAST(sum(c) AS BIGINT) AS rows, CAST(sum(c - 1) AS BIGINT) AS repeated_rows,
       CAST(COALESCE(sum(c) FILTER (WHERE class IS NULL), 0) AS BIGINT) AS null_class,
       CAST(COALESCE(sum(c) FILTER (WHERE amount IS NULL), 0) AS BIGINT) AS null_amount,
       CAST(COALESCE(sum(c) FILTER (WHERE time_seconds IS NULL), 0) AS BIGINT) AS null_time,
       CAST(COALESCE(sum(c) FILTER (WHERE fraud_probability IS NULL), 0) AS BIGINT) AS null_probability,
       CAST(COALESCE(sum(c) FILTER (WHERE (class IS NOT NULL AND class NOT IN (0.0, 1.0))
                        OR (prediction IS NOT NULL AND prediction NOT IN (0.0, 1.0))), 0) AS BIGINT) AS bad_label,
       CAST(COALESCE(sum(c) FILTER (WHERE fraud_probability IS NOT NULL
                        AND ((CAST(fraud_probability AS VARCHAR) IN ('nan', '-nan')) OR fraud_probability < 0 OR fraud_probability > 1)), 0) AS BIGINT) AS bad_probability,
       CAST(COALESCE(sum(c) FILTER (WHERE fraud_probability IS NOT NULL
                        AND ((prediction = 1.0) <> (fraud_probability > 0.5))), 0) AS BIGINT) AS inconsistent
FROM copies GROUP BY run_id, model_version
