WITH stored AS (SELECT DISTINCT * FROM card_txns),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) AS rn FROM stored
),
cur AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1),
typed AS (
  SELECT txn_id,
    v1,
    v2,
    v3,
    v4,
    v5,
    v6,
    v7,
    v8,
    (CASE WHEN regexp_matches(trim(v9, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(v9, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE) WHEN trim(v9, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = 'NaN' THEN CAST('NaN' AS DOUBLE) END) AS v9,
    v10,
    v11,
    v12,
    v13,
    v14,
    v15,
    v16,
    v17,
    v18,
    v19,
    v20,
    v21,
    v22,
    v23,
    v24,
    v25,
    v26,
    v27,
    v28,
    amount,
    time.long AS time_seconds,
    CASE WHEN (CAST(amount AS VARCHAR) IN ('nan', '-nan')) THEN amount WHEN amount > 0 THEN ln(amount) ELSE 0.0 END AS amount_log,
    CASE WHEN (time.long % 86400) > 432000 THEN 1.0 ELSE 0.0 END AS is_weekend_approx,
    CAST(class AS INTEGER) AS class
  FROM cur
),
clean AS (
  SELECT *, COALESCE(class IN (0, 1) AND v1 IS NOT NULL AND NOT (CAST(CAST(v1 AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) AND v2 IS NOT NULL AND NOT (CAST(CAST(v2 AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) AND v3 IS NOT NULL AND NOT (CAST(CAST(v3 AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) AND v4 IS NOT NULL AND NOT (CAST(CAST(v4 AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) AND v5 IS NOT NULL AND NOT (CAST(CAST(v5 AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) AND v6 IS NOT NULL AND NOT (CAST(CAST(v6 AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) AND v7 IS NOT NULL AND NOT (CAST(CAST(v7 AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) AND v8 IS NOT NULL AND NOT (CAST(CAST(v8 AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) AND v9 IS NOT NULL AND NOT (CAST(CAST(v9 AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) AND v10 IS NOT NULL AND NOT (CAST(CAST(v10 AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) AND v11 IS NOT NULL AND NOT (CAST(CAST(v11 AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) AND v12 IS NOT NULL AND NOT (CAST(CAST(v12 AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) AND v13 IS NOT NULL AND NOT (CAST(CAST(v13 AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) AND v14 IS NOT NULL AND NOT (CAST(CAST(v14 AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) AND v15 IS NOT NULL AND NOT (CAST(CAST(v15 AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) AND v16 IS NOT NULL AND NOT (CAST(CAST(v16 AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) AND v17 IS NOT NULL AND NOT (CAST(CAST(v17 AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) AND v18 IS NOT NULL AND NOT (CAST(CAST(v18 AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) AND v19 IS NOT NULL AND NOT (CAST(CAST(v19 AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) AND v20 IS NOT NULL AND NOT (CAST(CAST(v20 AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) AND v21 IS NOT NULL AND NOT (CAST(CAST(v21 AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) AND v22 IS NOT NULL AND NOT (CAST(CAST(v22 AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) AND v23 IS NOT NULL AND NOT (CAST(CAST(v23 AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) AND v24 IS NOT NULL AND NOT (CAST(CAST(v24 AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) AND v25 IS NOT NULL AND NOT (CAST(CAST(v25 AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) AND v26 IS NOT NULL AND NOT (CAST(CAST(v26 AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) AND v27 IS NOT NULL AND NOT (CAST(CAST(v27 AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) AND v28 IS NOT NULL AND NOT (CAST(CAST(v28 AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) AND amount IS NOT NULL AND NOT (CAST(CAST(amount AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) AND time_seconds IS NOT NULL AND NOT (CAST(CAST(time_seconds AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) AND amount_log IS NOT NULL AND NOT (CAST(CAST(amount_log AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) AND is_weekend_approx IS NOT NULL AND NOT (CAST(CAST(is_weekend_approx AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')), false) AS is_valid
  FROM typed
)
SELECT txn_id, [CAST(v1 AS DOUBLE), CAST(v2 AS DOUBLE), CAST(v3 AS DOUBLE), CAST(v4 AS DOUBLE), CAST(v5 AS DOUBLE), CAST(v6 AS DOUBLE), CAST(v7 AS DOUBLE), CAST(v8 AS DOUBLE), CAST(v9 AS DOUBLE), CAST(v10 AS DOUBLE), CAST(v11 AS DOUBLE), CAST(v12 AS DOUBLE), CAST(v13 AS DOUBLE), CAST(v14 AS DOUBLE), CAST(v15 AS DOUBLE), CAST(v16 AS DOUBLE), CAST(v17 AS DOUBLE), CAST(v18 AS DOUBLE), CAST(v19 AS DOUBLE), CAST(v20 AS DOUBLE), CAST(v21 AS DOUBLE), CAST(v22 AS DOUBLE), CAST(v23 AS DOUBLE), CAST(v24 AS DOUBLE), CAST(v25 AS DOUBLE), CAST(v26 AS DOUBLE), CAST(v27 AS DOUBLE), CAST(v28 AS DOUBLE), CAST(amount AS DOUBLE), CAST(time_seconds AS DOUBLE), CAST(amount_log AS DOUBLE), CAST(is_weekend_approx AS DOUBLE)] AS features
FROM clean WHERE is_valid
