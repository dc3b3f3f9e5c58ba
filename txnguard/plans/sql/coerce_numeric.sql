-- v9 as stored and read as a double.
SELECT txn_id, ingested_at, v9 AS v9_text, CASE WHEN regexp_matches(trim(v9, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(v9, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE) WHEN trim(v9, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS v9
FROM card_txns
