SELECT
    place AS position, rank, symbol, name, price_usd, market_cap_usd, volume_24h,
    change_24h AS change_24h_percent, created_at
FROM $leading_assets
WHERE place <= 10
