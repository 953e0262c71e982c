WITH movers AS $ranked_movers, counts (table_name, rows_removed, rows_written, rows_before) AS (
    SELECT
        'volatility_analysis', count(*) FILTER (analysis_date::DATE = DATE '2025-03-31'),
        (SELECT count(*) FROM $todays_assets), count(*)
    FROM volatility_analysis
    UNION ALL
    SELECT
        'top_movers', count(*) FILTER (analysis_date::DATE = DATE '2025-03-31'),
        (SELECT count(*) FROM movers), count(*)
    FROM top_movers
    UNION ALL
    SELECT
        'market_sentiment', count(*) FILTER (analysis_date::DATE = DATE '2025-03-31'), 1, count(*)
    FROM market_sentiment
    UNION ALL
    SELECT 'daily_performance', count(*) FILTER (report_date = DATE '2025-03-31'), 1, count(*)
    FROM daily_performance
    UNION ALL
    SELECT
        'ranking_history', count(*) FILTER (snapshot_date = TIMESTAMP '2025-03-31 18:00:00'),
        (SELECT count(*) FROM $todays_assets), count(*)
    FROM ranking_history
    UNION ALL
    SELECT
        'reports',
        count(*) FILTER (report_type = 'daily_analysis' AND report_date = '2025-03-31 18:00:00'),
        1,
        count(*)
    FROM reports
)
SELECT * EXCLUDE (rows_before), rows_before - rows_removed + rows_written AS rows_after FROM counts
