-- The job's weekend flag (always 0.0) and the weekly flag (Saturday, Sunday).
SELECT txn_id, ingested_at, time.long AS time_seconds,
       CASE WHEN (time.long % 86400) > 432000 THEN 1.0 ELSE 0.0 END AS is_weekend_approx,
       CASE WHEN ((time.long % 604800) + 604800) % 604800 >= 432000 THEN 1.0 ELSE 0.0 END AS is_weekend_weekly
FROM card_txns
