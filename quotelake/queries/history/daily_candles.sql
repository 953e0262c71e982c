SELECT
    cryptocurrency_id,
    trade_date,
    first(price_usd ORDER BY timestamp, id) AS open_price,
    max(price_usd) AS high_price,
    min(price_usd) AS low_price,
    last(price_usd ORDER BY timestamp, id) AS close_price,
    count(*) AS price_records,
    last(market_cap_usd ORDER BY timestamp, id) AS close_market_cap,
    last(volume_usd_24hr ORDER BY timestamp, id) AS close_volume
FROM $placed_prices
GROUP BY ALL
