WITH rows AS (SELECT DISTINCT * FROM model_scores)
SELECT model_version,
       CAST(make_timestamp((epoch_us(scored_at) // 86400000000) * 86400000000) AS DATE) AS scored_date,
       count(*) AS n,
       avg(fraud_probability) FILTER (WHERE fraud_probability IS NOT NULL
                                        AND CAST(fraud_probability AS VARCHAR) NOT IN ('nan', '-nan')) AS mean_probability,
       count(*) FILTER (WHERE prediction = 1.0) AS flagged,
       100.0 * count(*) FILTER (WHERE prediction = 1.0) / count(*) AS flagged_pct
FROM rows GROUP BY ALL
