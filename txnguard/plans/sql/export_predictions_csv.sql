-- One version's stored rows (repeats kept) as the exported doubles.
SELECT CAST(time_seconds AS DOUBLE) AS time_seconds, CAST(amount AS DOUBLE) AS amount,
       CAST(class AS DOUBLE) AS class, CAST(prediction AS DOUBLE) AS prediction
FROM model_scores WHERE model_version = 'rf-150x12-c'
