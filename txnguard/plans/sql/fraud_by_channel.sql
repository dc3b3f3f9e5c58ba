WITH current AS (
    SELECT txn_id, class, amount FROM card_txns
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC, class DESC NULLS LAST, amount DESC NULLS LAST) = 1
),
last AS (
    SELECT txn_id, nullif(lower(trim(channel, E' \t\n\r\x0b\x0c')), '') AS channel,
           nullif(lower(trim(country, E' \t\n\r\x0b\x0c')), '') AS country
    FROM txn_messages QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY message_id DESC) = 1
)
SELECT channel, country, count(*) AS n, count(*) FILTER (class = 1) AS frauds,
       count(*) FILTER (class IS NULL OR class NOT IN (0, 1)) AS unlabeled,
       100.0 * count(*) FILTER (class = 1) / nullif(count(*) FILTER (class IN (0, 1)), 0) AS fraud_rate_pct,
       coalesce(sum(amount) FILTER (class = 1 AND NOT isnan(amount)), 0.0) AS fraud_amount
FROM current LEFT JOIN last USING (txn_id)
GROUP BY channel, country
