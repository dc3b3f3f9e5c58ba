WITH stored AS (SELECT DISTINCT * FROM card_txns),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) AS rn FROM stored
),
cur AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1),
versions AS (SELECT txn_id, count(*) AS versions FROM stored GROUP BY txn_id)
SELECT cur.*, versions.versions
FROM cur JOIN versions USING (txn_id)
