SELECT
    'daily_analysis' AS report_type,
    TIMESTAMP '2025-03-31 18:00:00' AS report_date,
    count(*) AS total_cryptos,
    (((sum(price_usd) * 100000000)::HUGEINT * 10 // count(price_usd))::DECIMAL(28, 0)
        * 0.000000001)::DECIMAL(20, 8) AS avg_price,
    sum(market_cap_usd)::DECIMAL(30, 2) AS total_market_cap,
    'Daily market analysis as of 2025-03-31 18:00:00.' AS report_content
FROM $todays_assets
