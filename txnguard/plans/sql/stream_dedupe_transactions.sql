-- The distinct rows of the raw table.
SELECT DISTINCT * FROM card_txns
