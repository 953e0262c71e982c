SELECT
    'assets' AS section, place AS position,
    rank, symbol, name, price_usd, market_cap_usd, volume_24h, change_24h, direction
FROM $leading_assets
WHERE place <= 10
UNION ALL BY NAME
SELECT * FROM $report_totals
