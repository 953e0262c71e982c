SELECT
    (row_number() OVER (ORDER BY volume_usd_24hr DESC, id))::INTEGER AS position,
    symbol, name, volume_usd_24hr AS volume_24h, price_usd::DECIMAL(20, 4) AS price_usd
FROM assets
WHERE volume_usd_24hr IS NOT NULL
QUALIFY position <= 10
