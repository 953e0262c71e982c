SELECT * FROM $daily_analysis
WHERE table_name IN ('volatility_analysis', 'top_movers', 'market_sentiment')
