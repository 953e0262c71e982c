WITH counts (check_name, what, row_count) AS (
    SELECT 'cryptocurrencies_today', 'assets updated', count(*) FROM $todays_assets
    UNION ALL
    SELECT 'null_prices', 'assets without a price', count(*) - count(price_usd) FROM $todays_assets
    UNION ALL
    SELECT 'volatility_analysis_today', 'volatility rows', count(*)
    FROM volatility_analysis WHERE analysis_date::DATE = DATE '2025-03-31'
    UNION ALL
    SELECT 'market_sentiment_today', 'sentiment rows', count(*)
    FROM market_sentiment WHERE analysis_date::DATE = DATE '2025-03-31'
    UNION ALL
    SELECT 'daily_performance_today', 'performance rows', count(*)
    FROM daily_performance WHERE report_date = DATE '2025-03-31'
)
SELECT
    check_name,
    CASE WHEN check_name = 'null_prices'
        THEN if(row_count = 0, 'OK', 'ERROR')
        ELSE if(row_count > 0, 'OK', 'WARNING')
    END AS status,
    row_count,
    format('Found {} {} today.', row_count, what) AS details
FROM counts
