SELECT
    volatility_category,
    count(*) AS row_count,
    avg(abs_change) AS avg_change,
    max(abs_change) AS max_change
FROM volatility_analysis
WHERE analysis_date BETWEEN TIMESTAMP '2025-03-31' AND TIMESTAMP '2025-03-31 18:00:00'
GROUP BY ALL
