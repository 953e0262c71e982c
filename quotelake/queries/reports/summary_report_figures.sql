SELECT * FROM $report_totals
UNION ALL BY NAME
SELECT 'assets' AS section, place AS position, rank, symbol, price_usd, change_24h, direction
FROM $leading_assets
WHERE place <= 5
