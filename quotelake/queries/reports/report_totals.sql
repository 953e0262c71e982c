SELECT
    'totals' AS section, 1 AS position,
    total_cryptocurrencies AS asset_count, avg_price, total_market_cap
FROM $market_stats
