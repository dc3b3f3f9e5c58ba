-- Seconds from the time choice column; the text branch recovered when whole.
SELECT txn_id, ingested_at, time.long AS time_seconds,
       COALESCE(time.long,
         CASE WHEN regexp_matches(trim(time.string, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
               AND TRY_CAST(trim(time.string, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DECIMAL(38, 18)) = floor(TRY_CAST(trim(time.string, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DECIMAL(38, 18)))
              THEN TRY_CAST(TRY_CAST(trim(time.string, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DECIMAL(38, 18)) AS BIGINT) END) AS time_recovered
FROM card_txns
