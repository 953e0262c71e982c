-- An exact mean is cut off one digit past its column's scale, and the final cast does the rounding.
SELECT
    count(*) AS total_cryptocurrencies,
    (((sum(price_usd) * 100000000)::HUGEINT * 10 // count(price_usd))::DECIMAL(28, 0)
        * 0.000000001)::DECIMAL(20, 4) AS avg_price,
    sum(market_cap_usd)::DECIMAL(30, 2) AS total_market_cap,
    sum(volume_usd_24hr)::DECIMAL(30, 2) AS total_volume_24h,
    (((sum(change_percent_24hr) * 10000)::HUGEINT * 10
        // count(change_percent_24hr))::DECIMAL(28, 0)
        * 0.00001)::DECIMAL(10, 2) AS avg_change_24h
FROM assets
WHERE price_usd IS NOT NULL
