WITH market_trends AS (
    SELECT
        NULL::BIGINT AS id, NULL::TIMESTAMP AS analysis_date, NULL::TEXT AS symbol,
        NULL::TEXT AS name, NULL::DECIMAL(10, 4) AS avg_change_7d, NULL::TEXT AS trend_direction,
        NULL::TEXT AS price_trend, NULL::BIGINT AS data_points, NULL::TIMESTAMP AS created_at
    WHERE false
), profiles (table_name, column_name, profile) AS (
    SELECT 'assets', * FROM (UNPIVOT (
        SELECT {kind: typeof(min(COLUMNS(*))), total: count(*), filled: count(COLUMNS(*))} AS '\0'
        FROM assets
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'price_history', * FROM (UNPIVOT (
        SELECT {kind: typeof(min(COLUMNS(*))), total: count(*), filled: count(COLUMNS(*))} AS '\0'
        FROM price_history
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'volatility_analysis', * FROM (UNPIVOT (
        SELECT {kind: typeof(min(COLUMNS(*))), total: count(*), filled: count(COLUMNS(*))} AS '\0'
        FROM volatility_analysis
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'top_movers', * FROM (UNPIVOT (
        SELECT {kind: typeof(min(COLUMNS(*))), total: count(*), filled: count(COLUMNS(*))} AS '\0'
        FROM top_movers
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'market_sentiment', * FROM (UNPIVOT (
        SELECT {kind: typeof(min(COLUMNS(*))), total: count(*), filled: count(COLUMNS(*))} AS '\0'
        FROM market_sentiment
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'daily_performance', * FROM (UNPIVOT (
        SELECT {kind: typeof(min(COLUMNS(*))), total: count(*), filled: count(COLUMNS(*))} AS '\0'
        FROM daily_performance
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'ranking_history', * FROM (UNPIVOT (
        SELECT {kind: typeof(min(COLUMNS(*))), total: count(*), filled: count(COLUMNS(*))} AS '\0'
        FROM ranking_history
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'reports', * FROM (UNPIVOT (
        SELECT {kind: typeof(min(COLUMNS(*))), total: count(*), filled: count(COLUMNS(*))} AS '\0'
        FROM reports
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'market_trends', * FROM (UNPIVOT (
        SELECT {kind: typeof(min(COLUMNS(*))), total: count(*), filled: count(COLUMNS(*))} AS '\0'
        FROM market_trends
    ) ON COLUMNS(*))
)
SELECT
    table_name,
    column_name,
    CASE profile.kind
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'INTEGER' THEN 'int'
        WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
        ELSE lower(profile.kind)
    END AS data_type,
    profile.total AS row_count,
    profile.total - profile.filled AS null_count
FROM profiles
