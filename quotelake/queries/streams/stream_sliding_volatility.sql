WITH members AS (
    SELECT
        cryptocurrency_id AS id,
        price_usd,
        timestamp,
        trade_date + to_hours(6 * unnest(range(8))) AS window_end
    FROM $placed_prices
)
SELECT
    id, window_end, symbol,
    count(*) AS price_records,
    avg(price_usd) AS avg_price,
    stddev_samp(price_usd * 100000000) / 100000000 AS price_volatility
FROM members
JOIN (SELECT id, symbol FROM assets) USING (id)
WHERE timestamp > window_end - INTERVAL 24 HOUR AND timestamp <= window_end
GROUP BY ALL
HAVING price_records > 5
