SELECT
    (row_number() OVER (ORDER BY timestamp DESC, id DESC))::INTEGER AS position,
    cryptocurrency_id, timestamp, price_usd::DECIMAL(20, 4) AS price_usd, market_cap_usd
FROM $last_day_prices
WHERE cryptocurrency_id IN (SELECT id FROM assets WHERE symbol = 'BTC')
QUALIFY position <= 20
