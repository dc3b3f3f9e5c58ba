WITH headers AS (
  SELECT file_path, list_transform(list_transform(regexp_extract_all(',' || regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), ''), ',("(?:[^"]|"")*"|[^,]*)', 1), lambda f: CASE WHEN regexp_matches(trim(f, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '^".*"$') THEN trim(replace(substr(trim(f, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), 2, length(trim(f, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) - 2), '""', '"'), ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) ELSE trim(f, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) END), lambda x: lower(x)) AS names
  FROM landing_lines WHERE line_no = 1
),
split AS (
  SELECT l.file_path, l.line_no, l.line, h.names,
         regexp_replace(line, '\r$', '') AS text,
         list_transform(regexp_extract_all(',' || regexp_replace(line, '\r$', ''), ',("(?:[^"]|"")*"|[^,]*)', 1), lambda f: CASE WHEN regexp_matches(trim(f, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '^".*"$') THEN trim(replace(substr(trim(f, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), 2, length(trim(f, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) - 2), '""', '"'), ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) ELSE trim(f, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) END) AS fields,
         list_transform(list_transform(regexp_extract_all(',' || regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), ''), ',("(?:[^"]|"")*"|[^,]*)', 1), lambda f: CASE WHEN regexp_matches(trim(f, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '^".*"$') THEN trim(replace(substr(trim(f, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), 2, length(trim(f, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) - 2), '""', '"'), ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) ELSE trim(f, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) END), lambda x: lower(x)) AS norm
  FROM landing_lines l JOIN headers h USING (file_path)
),
vals AS (
  SELECT *, fields[list_position(names, 'time')] AS raw_time,
         fields[list_position(names, 'v1')] AS raw_v1,
         fields[list_position(names, 'v2')] AS raw_v2,
         fields[list_position(names, 'v3')] AS raw_v3,
         fields[list_position(names, 'v4')] AS raw_v4,
         fields[list_position(names, 'v5')] AS raw_v5,
         fields[list_position(names, 'v6')] AS raw_v6,
         fields[list_position(names, 'v7')] AS raw_v7,
         fields[list_position(names, 'v8')] AS raw_v8,
         fields[list_position(names, 'v9')] AS raw_v9,
         fields[list_position(names, 'v10')] AS raw_v10,
         fields[list_position(names, 'v11')] AS raw_v11,
         fields[list_position(names, 'v12')] AS raw_v12,
         fields[list_position(names, 'v13')] AS raw_v13,
         fields[list_position(names, 'v14')] AS raw_v14,
         fields[list_position(names, 'v15')] AS raw_v15,
         fields[list_position(names, 'v16')] AS raw_v16,
         fields[list_position(names, 'v17')] AS raw_v17,
         fields[list_position(names, 'v18')] AS raw_v18,
         fields[list_position(names, 'v19')] AS raw_v19,
         fields[list_position(names, 'v20')] AS raw_v20,
         fields[list_position(names, 'v21')] AS raw_v21,
         fields[list_position(names, 'v22')] AS raw_v22,
         fields[list_position(names, 'v23')] AS raw_v23,
         fields[list_position(names, 'v24')] AS raw_v24,
         fields[list_position(names, 'v25')] AS raw_v25,
         fields[list_position(names, 'v26')] AS raw_v26,
         fields[list_position(names, 'v27')] AS raw_v27,
         fields[list_position(names, 'v28')] AS raw_v28,
         fields[list_position(names, 'amount')] AS raw_amount,
         fields[list_position(names, 'class')] AS raw_class
  FROM split
),
typed AS (
  SELECT *, CASE WHEN regexp_matches(raw_time, '^[+-]?[0-9]+$') THEN TRY_CAST(raw_time AS BIGINT) END AS time_seconds,
         CASE WHEN regexp_matches(raw_v1, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(raw_v1 AS DOUBLE) END AS v1,
         CASE WHEN regexp_matches(raw_v2, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(raw_v2 AS DOUBLE) END AS v2,
         CASE WHEN regexp_matches(raw_v3, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(raw_v3 AS DOUBLE) END AS v3,
         CASE WHEN regexp_matches(raw_v4, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(raw_v4 AS DOUBLE) END AS v4,
         CASE WHEN regexp_matches(raw_v5, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(raw_v5 AS DOUBLE) END AS v5,
         CASE WHEN regexp_matches(raw_v6, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(raw_v6 AS DOUBLE) END AS v6,
         CASE WHEN regexp_matches(raw_v7, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(raw_v7 AS DOUBLE) END AS v7,
         CASE WHEN regexp_matches(raw_v8, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(raw_v8 AS DOUBLE) END AS v8,
         CASE WHEN regexp_matches(raw_v9, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(raw_v9 AS DOUBLE) END AS v9,
         CASE WHEN regexp_matches(raw_v10, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(raw_v10 AS DOUBLE) END AS v10,
         CASE WHEN regexp_matches(raw_v11, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(raw_v11 AS DOUBLE) END AS v11,
         CASE WHEN regexp_matches(raw_v12, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(raw_v12 AS DOUBLE) END AS v12,
         CASE WHEN regexp_matches(raw_v13, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(raw_v13 AS DOUBLE) END AS v13,
         CASE WHEN regexp_matches(raw_v14, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(raw_v14 AS DOUBLE) END AS v14,
         CASE WHEN regexp_matches(raw_v15, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(raw_v15 AS DOUBLE) END AS v15,
         CASE WHEN regexp_matches(raw_v16, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(raw_v16 AS DOUBLE) END AS v16,
         CASE WHEN regexp_matches(raw_v17, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(raw_v17 AS DOUBLE) END AS v17,
         CASE WHEN regexp_matches(raw_v18, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(raw_v18 AS DOUBLE) END AS v18,
         CASE WHEN regexp_matches(raw_v19, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(raw_v19 AS DOUBLE) END AS v19,
         CASE WHEN regexp_matches(raw_v20, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(raw_v20 AS DOUBLE) END AS v20,
         CASE WHEN regexp_matches(raw_v21, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(raw_v21 AS DOUBLE) END AS v21,
         CASE WHEN regexp_matches(raw_v22, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(raw_v22 AS DOUBLE) END AS v22,
         CASE WHEN regexp_matches(raw_v23, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(raw_v23 AS DOUBLE) END AS v23,
         CASE WHEN regexp_matches(raw_v24, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(raw_v24 AS DOUBLE) END AS v24,
         CASE WHEN regexp_matches(raw_v25, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(raw_v25 AS DOUBLE) END AS v25,
         CASE WHEN regexp_matches(raw_v26, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(raw_v26 AS DOUBLE) END AS v26,
         CASE WHEN regexp_matches(raw_v27, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(raw_v27 AS DOUBLE) END AS v27,
         CASE WHEN regexp_matches(raw_v28, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(raw_v28 AS DOUBLE) END AS v28,
         CASE WHEN regexp_matches(raw_amount, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(raw_amount AS DOUBLE) END AS amount,
         CASE WHEN raw_class IN ('0', '1') THEN CAST(raw_class AS INTEGER) END AS class
  FROM vals
),
parsed AS (
  SELECT *,
    CASE WHEN line_no = 1 THEN NULL
         WHEN text = '' THEN 'empty'
         WHEN norm = names OR norm = ['time', 'v1', 'v2', 'v3', 'v4', 'v5', 'v6', 'v7', 'v8', 'v9', 'v10', 'v11', 'v12', 'v13', 'v14', 'v15', 'v16', 'v17', 'v18', 'v19', 'v20', 'v21', 'v22', 'v23', 'v24', 'v25', 'v26', 'v27', 'v28', 'amount', 'class'] THEN 'header'
         WHEN len(fields) <> 31 THEN 'field_count'
         WHEN (raw_time IS NOT NULL AND raw_time <> '' AND time_seconds IS NULL)
           OR (raw_v1 IS NOT NULL AND raw_v1 <> '' AND v1 IS NULL)
           OR (raw_v2 IS NOT NULL AND raw_v2 <> '' AND v2 IS NULL)
           OR (raw_v3 IS NOT NULL AND raw_v3 <> '' AND v3 IS NULL)
           OR (raw_v4 IS NOT NULL AND raw_v4 <> '' AND v4 IS NULL)
           OR (raw_v5 IS NOT NULL AND raw_v5 <> '' AND v5 IS NULL)
           OR (raw_v6 IS NOT NULL AND raw_v6 <> '' AND v6 IS NULL)
           OR (raw_v7 IS NOT NULL AND raw_v7 <> '' AND v7 IS NULL)
           OR (raw_v8 IS NOT NULL AND raw_v8 <> '' AND v8 IS NULL)
           OR (raw_v9 IS NOT NULL AND raw_v9 <> '' AND v9 IS NULL)
           OR (raw_v10 IS NOT NULL AND raw_v10 <> '' AND v10 IS NULL)
           OR (raw_v11 IS NOT NULL AND raw_v11 <> '' AND v11 IS NULL)
           OR (raw_v12 IS NOT NULL AND raw_v12 <> '' AND v12 IS NULL)
           OR (raw_v13 IS NOT NULL AND raw_v13 <> '' AND v13 IS NULL)
           OR (raw_v14 IS NOT NULL AND raw_v14 <> '' AND v14 IS NULL)
           OR (raw_v15 IS NOT NULL AND raw_v15 <> '' AND v15 IS NULL)
           OR (raw_v16 IS NOT NULL AND raw_v16 <> '' AND v16 IS NULL)
           OR (raw_v17 IS NOT NULL AND raw_v17 <> '' AND v17 IS NULL)
           OR (raw_v18 IS NOT NULL AND raw_v18 <> '' AND v18 IS NULL)
           OR (raw_v19 IS NOT NULL AND raw_v19 <> '' AND v19 IS NULL)
           OR (raw_v20 IS NOT NULL AND raw_v20 <> '' AND v20 IS NULL)
           OR (raw_v21 IS NOT NULL AND raw_v21 <> '' AND v21 IS NULL)
           OR (raw_v22 IS NOT NULL AND raw_v22 <> '' AND v22 IS NULL)
           OR (raw_v23 IS NOT NULL AND raw_v23 <> '' AND v23 IS NULL)
           OR (raw_v24 IS NOT NULL AND raw_v24 <> '' AND v24 IS NULL)
           OR (raw_v25 IS NOT NULL AND raw_v25 <> '' AND v25 IS NULL)
           OR (raw_v26 IS NOT NULL AND raw_v26 <> '' AND v26 IS NULL)
           OR (raw_v27 IS NOT NULL AND raw_v27 <> '' AND v27 IS NULL)
           OR (raw_v28 IS NOT NULL AND raw_v28 <> '' AND v28 IS NULL)
           OR (raw_amount IS NOT NULL AND raw_amount <> '' AND amount IS NULL)
           OR (raw_class IS NOT NULL AND raw_class <> '' AND class IS NULL) THEN 'bad_value'
    END AS reason,
    line_no <> 1 AND text <> '' AND NOT (norm = names OR norm = ['time', 'v1', 'v2', 'v3', 'v4', 'v5', 'v6', 'v7', 'v8', 'v9', 'v10', 'v11', 'v12', 'v13', 'v14', 'v15', 'v16', 'v17', 'v18', 'v19', 'v20', 'v21', 'v22', 'v23', 'v24', 'v25', 'v26', 'v27', 'v28', 'amount', 'class']) AND len(fields) = 31 AS is_data
  FROM typed
)
SELECT file_path, line_no, reason, line FROM parsed WHERE reason IS NOT NULL
