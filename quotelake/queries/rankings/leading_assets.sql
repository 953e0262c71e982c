SELECT
    (row_number() OVER (ORDER BY rank NULLS LAST, id))::INTEGER AS place,
    id, rank, symbol, name, market_cap_usd, created_at,
    price_usd::DECIMAL(20, 4) AS price_usd,
    volume_usd_24hr AS volume_24h,
    change_percent_24hr::DECIMAL(10, 2) AS change_24h,
    CASE WHEN change_24h > 0 THEN 'UP' WHEN change_24h < 0 THEN 'DOWN' ELSE 'STABLE' END
        AS direction
FROM assets
WHERE market_cap_usd IS NOT NULL
