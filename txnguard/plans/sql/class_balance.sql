-- Stored rows, frauds, normal rows and unlabeled rows of the raw table.
SELECT count(*) AS total,
       count(*) FILTER (WHERE class = 1) AS fraud,
       count(*) FILTER (WHERE class = 0) AS normal,
       count(*) FILTER (WHERE class IS NULL OR class NOT IN (0, 1)) AS unlabeled
FROM card_txns
