SELECT cryptocurrency_id, trade_date, last(price_usd ORDER BY timestamp, id) AS price_usd
FROM $placed_prices
WHERE price_usd > 0
GROUP BY ALL
