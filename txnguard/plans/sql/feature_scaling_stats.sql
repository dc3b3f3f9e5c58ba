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
),
v AS (SELECT * FROM clean WHERE is_valid)
SELECT 1 AS position, 'v1' AS feature, count(*) AS n, avg(CAST(v1 AS DOUBLE)) AS mean, COALESCE(stddev_samp(CAST(v1 AS DOUBLE)), 0.0) AS std FROM v
UNION ALL
SELECT 2 AS position, 'v2' AS feature, count(*) AS n, avg(CAST(v2 AS DOUBLE)) AS mean, COALESCE(stddev_samp(CAST(v2 AS DOUBLE)), 0.0) AS std FROM v
UNION ALL
SELECT 3 AS position, 'v3' AS feature, count(*) AS n, avg(CAST(v3 AS DOUBLE)) AS mean, COALESCE(stddev_samp(CAST(v3 AS DOUBLE)), 0.0) AS std FROM v
UNION ALL
SELECT 4 AS position, 'v4' AS feature, count(*) AS n, avg(CAST(v4 AS DOUBLE)) AS mean, COALESCE(stddev_samp(CAST(v4 AS DOUBLE)), 0.0) AS std FROM v
UNION ALL
SELECT 5 AS position, 'v5' AS feature, count(*) AS n, avg(CAST(v5 AS DOUBLE)) AS mean, COALESCE(stddev_samp(CAST(v5 AS DOUBLE)), 0.0) AS std FROM v
UNION ALL
SELECT 6 AS position, 'v6' AS feature, count(*) AS n, avg(CAST(v6 AS DOUBLE)) AS mean, COALESCE(stddev_samp(CAST(v6 AS DOUBLE)), 0.0) AS std FROM v
UNION ALL
SELECT 7 AS position, 'v7' AS feature, count(*) AS n, avg(CAST(v7 AS DOUBLE)) AS mean, COALESCE(stddev_samp(CAST(v7 AS DOUBLE)), 0.0) AS std FROM v
UNION ALL
SELECT 8 AS position, 'v8' AS feature, count(*) AS n, avg(CAST(v8 AS DOUBLE)) AS mean, COALESCE(stddev_samp(CAST(v8 AS DOUBLE)), 0.0) AS std FROM v
UNION ALL
SELECT 9 AS position, 'v9' AS feature, count(*) AS n, avg(CAST(v9 AS DOUBLE)) AS mean, COALESCE(stddev_samp(CAST(v9 AS DOUBLE)), 0.0) AS std FROM v
UNION ALL
SELECT 10 AS position, 'v10' AS feature, count(*) AS n, avg(CAST(v10 AS DOUBLE)) AS mean, COALESCE(stddev_samp(CAST(v10 AS DOUBLE)), 0.0) AS std FROM v
UNION ALL
SELECT 11 AS position, 'v11' AS feature, count(*) AS n, avg(CAST(v11 AS DOUBLE)) AS mean, COALESCE(stddev_samp(CAST(v11 AS DOUBLE)), 0.0) AS std FROM v
UNION ALL
SELECT 12 AS position, 'v12' AS feature, count(*) AS n, avg(CAST(v12 AS DOUBLE)) AS mean, COALESCE(stddev_samp(CAST(v12 AS DOUBLE)), 0.0) AS std FROM v
UNION ALL
SELECT 13 AS position, 'v13' AS feature, count(*) AS n, avg(CAST(v13 AS DOUBLE)) AS mean, COALESCE(stddev_samp(CAST(v13 AS DOUBLE)), 0.0) AS std FROM v
UNION ALL
SELECT 14 AS position, 'v14' AS feature, count(*) AS n, avg(CAST(v14 AS DOUBLE)) AS mean, COALESCE(stddev_samp(CAST(v14 AS DOUBLE)), 0.0) AS std FROM v
UNION ALL
SELECT 15 AS position, 'v15' AS feature, count(*) AS n, avg(CAST(v15 AS DOUBLE)) AS mean, COALESCE(stddev_samp(CAST(v15 AS DOUBLE)), 0.0) AS std FROM v
UNION ALL
SELECT 16 AS position, 'v16' AS feature, count(*) AS n, avg(CAST(v16 AS DOUBLE)) AS mean, COALESCE(stddev_samp(CAST(v16 AS DOUBLE)), 0.0) AS std FROM v
UNION ALL
SELECT 17 AS position, 'v17' AS feature, count(*) AS n, avg(CAST(v17 AS DOUBLE)) AS mean, COALESCE(stddev_samp(CAST(v17 AS DOUBLE)), 0.0) AS std FROM v
UNION ALL
SELECT 18 AS position, 'v18' AS feature, count(*) AS n, avg(CAST(v18 AS DOUBLE)) AS mean, COALESCE(stddev_samp(CAST(v18 AS DOUBLE)), 0.0) AS std FROM v
UNION ALL
SELECT 19 AS position, 'v19' AS feature, count(*) AS n, avg(CAST(v19 AS DOUBLE)) AS mean, COALESCE(stddev_samp(CAST(v19 AS DOUBLE)), 0.0) AS std FROM v
UNION ALL
SELECT 20 AS position, 'v20' AS feature, count(*) AS n, avg(CAST(v20 AS DOUBLE)) AS mean, COALESCE(stddev_samp(CAST(v20 AS DOUBLE)), 0.0) AS std FROM v
UNION ALL
SELECT 21 AS position, 'v21' AS feature, count(*) AS n, avg(CAST(v21 AS DOUBLE)) AS mean, COALESCE(stddev_samp(CAST(v21 AS DOUBLE)), 0.0) AS std FROM v
UNION ALL
SELECT 22 AS position, 'v22' AS feature, count(*) AS n, avg(CAST(v22 AS DOUBLE)) AS mean, COALESCE(stddev_samp(CAST(v22 AS DOUBLE)), 0.0) AS std FROM v
UNION ALL
SELECT 23 AS position, 'v23' AS feature, count(*) AS n, avg(CAST(v23 AS DOUBLE)) AS mean, COALESCE(stddev_samp(CAST(v23 AS DOUBLE)), 0.0) AS std FROM v
UNION ALL
SELECT 24 AS position, 'v24' AS feature, count(*) AS n, avg(CAST(v24 AS DOUBLE)) AS mean, COALESCE(stddev_samp(CAST(v24 AS DOUBLE)), 0.0) AS std FROM v
UNION ALL
SELECT 25 AS position, 'v25' AS feature, count(*) AS n, avg(CAST(v25 AS DOUBLE)) AS mean, COALESCE(stddev_samp(CAST(v25 AS DOUBLE)), 0.0) AS std FROM v
UNION ALL
SELECT 26 AS position, 'v26' AS feature, count(*) AS n, avg(CAST(v26 AS DOUBLE)) AS mean, COALESCE(stddev_samp(CAST(v26 AS DOUBLE)), 0.0) AS std FROM v
UNION ALL
SELECT 27 AS position, 'v27' AS feature, count(*) AS n, avg(CAST(v27 AS DOUBLE)) AS mean, COALESCE(stddev_samp(CAST(v27 AS DOUBLE)), 0.0) AS std FROM v
UNION ALL
SELECT 28 AS position, 'v28' AS feature, count(*) AS n, avg(CAST(v28 AS DOUBLE)) AS mean, COALESCE(stddev_samp(CAST(v28 AS DOUBLE)), 0.0) AS std FROM v
UNION ALL
SELECT 29 AS position, 'amount' AS feature, count(*) AS n, avg(CAST(amount AS DOUBLE)) AS mean, COALESCE(stddev_samp(CAST(amount AS DOUBLE)), 0.0) AS std FROM v
UNION ALL
SELECT 30 AS position, 'time_seconds' AS feature, count(*) AS n, avg(CAST(time_seconds AS DOUBLE)) AS mean, COALESCE(stddev_samp(CAST(time_seconds AS DOUBLE)), 0.0) AS std FROM v
UNION ALL
SELECT 31 AS position, 'amount_log' AS feature, count(*) AS n, avg(CAST(amount_log AS DOUBLE)) AS mean, COALESCE(stddev_samp(CAST(amount_log AS DOUBLE)), 0.0) AS std FROM v
UNION ALL
SELECT 32 AS position, 'is_weekend_approx' AS feature, count(*) AS n, avg(CAST(is_weekend_approx AS DOUBLE)) AS mean, COALESCE(stddev_samp(CAST(is_weekend_approx AS DOUBLE)), 0.0) AS std FROM v
