WITH cutoffs (table_name, cutoff) AS (
    VALUES
        ('volatility_analysis', TIMESTAMP '2025-03-31' - INTERVAL 90 DAY),
        ('top_movers', TIMESTAMP '2025-03-31' - INTERVAL 90 DAY),
        ('market_sentiment', TIMESTAMP '2025-03-31' - INTERVAL 180 DAY),
        ('ranking_history', TIMESTAMP '2025-03-31' - INTERVAL 270 DAY),
        ('reports', TIMESTAMP '2025-03-31' - INTERVAL 30 DAY),
        ('price_history', TIMESTAMP '2025-03-31 18:00:00' - INTERVAL 30 DAY)
), stored (table_name, id, dated) AS (
    SELECT 'volatility_analysis', id, analysis_date FROM volatility_analysis
    UNION ALL SELECT 'top_movers', id, analysis_date FROM top_movers
    UNION ALL SELECT 'market_sentiment', id, analysis_date FROM market_sentiment
    UNION ALL SELECT 'ranking_history', id, snapshot_date FROM ranking_history
    UNION ALL SELECT 'reports', id, created_at FROM reports
    UNION ALL SELECT 'price_history', id, timestamp FROM price_history
)
SELECT
    table_name,
    cutoff,
    count(id) FILTER (dated IS NULL OR dated >= cutoff) AS rows_kept,
    count(id) FILTER (dated < cutoff) AS rows_deleted,
    min(dated) FILTER (dated >= cutoff) AS oldest_kept
FROM cutoffs
LEFT JOIN stored USING (table_name)
GROUP BY ALL
