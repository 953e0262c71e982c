SELECT 'latest_reports' AS object_name, 'view' AS kind, count(*) AS row_count FROM $latest_reports
UNION ALL SELECT 'current_volatility', 'view', count(*) FROM $current_volatility
UNION ALL SELECT 'current_market_sentiment', 'view', count(*) FROM $current_market_sentiment
UNION ALL SELECT 'top_performers_7d', 'view', count(*) FROM $top_performers_7d
UNION ALL SELECT 'generate_weekly_trends_report', 'function', count(*) FROM $weekly_trends
UNION ALL SELECT 'analyze_market_correlations', 'function', 2
UNION ALL SELECT 'check_data_integrity', 'function', count(*) FROM $data_integrity
