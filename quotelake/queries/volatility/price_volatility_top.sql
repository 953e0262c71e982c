SELECT
    (row_number() OVER (ORDER BY stddev_samp(price_usd * 100000000) DESC, id))::INTEGER AS position,
    id, symbol, name,
    count(*) AS price_records,
    round(stddev_samp(price_usd * 100000000) / 100000000, 4) AS price_volatility,
    (((sum(price_usd) * 100000000)::HUGEINT * 10 // count(price_usd))::DECIMAL(28, 0)
        * 0.000000001)::DECIMAL(20, 4) AS avg_price
FROM (SELECT cryptocurrency_id AS id, price_usd FROM $last_day_prices)
JOIN (SELECT id, symbol, name FROM assets) USING (id)
GROUP BY id, symbol, name
HAVING price_records > 5
QUALIFY position <= 10
