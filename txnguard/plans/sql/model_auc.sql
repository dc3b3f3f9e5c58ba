WITH rows AS (
    SELECT DISTINCT * FROM model_scores
    WHERE class IN (0.0, 1.0) AND fraud_probability >= 0 AND fraud_probability <= 1 AND NOT isnan(fraud_probability)
),
steps AS (
    SELECT model_version, fraud_probability AS p,
           count(*) FILTER (class = 1.0)::DOUBLE AS frauds, count(*) FILTER (class = 0.0)::DOUBLE AS normal
    FROM rows GROUP BY 1, 2
),
pairs AS (
    SELECT f.model_version, sum(f.frauds * s.normal * CASE WHEN f.p > s.p THEN 1 WHEN f.p = s.p THEN 0.5 ELSE 0 END) AS won
    FROM steps f JOIN steps s ON f.model_version = s.model_version
    WHERE f.frauds > 0 AND s.normal > 0 GROUP BY 1
),
flagged AS (
    SELECT f.model_version, f.p, any_value(f.frauds) AS frauds, sum(s.frauds) / sum(s.frauds + s.normal) AS found
    FROM steps f JOIN steps s ON f.model_version = s.model_version AND s.p >= f.p
    WHERE f.frauds > 0 GROUP BY 1, 2
),
precise AS (SELECT model_version, sum(found * frauds) / sum(frauds) AS average_precision FROM flagged GROUP BY 1)
SELECT model_version, sum(frauds + normal)::BIGINT AS n, sum(frauds)::BIGINT AS frauds,
       any_value(won) / nullif(sum(frauds) * sum(normal), 0) AS roc_auc, any_value(average_precision) AS average_precision
FROM steps LEFT JOIN pairs USING (model_version) LEFT JOIN precise USING (model_version)
GROUP BY model_version
