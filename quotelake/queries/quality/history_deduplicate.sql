SELECT
    min(id) AS id, cryptocurrency_id, price_usd, market_cap_usd, volume_usd_24hr, timestamp,
    count(*) - 1 AS copies_removed
FROM $placed_prices
GROUP BY ALL
UNION ALL
SELECT *, 0 FROM price_history WHERE cryptocurrency_id IS NULL OR timestamp IS NULL
