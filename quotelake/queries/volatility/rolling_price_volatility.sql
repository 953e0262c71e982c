SELECT
    cryptocurrency_id,
    timestamp,
    count(*) OVER trailing_day AS price_records,
    avg(price_usd) OVER trailing_day AS avg_price,
    CASE WHEN price_records > 5
        THEN stddev_samp(price_usd * 100000000) OVER trailing_day / 100000000
    END AS price_volatility
FROM $placed_prices
WINDOW trailing_day AS (
    PARTITION BY cryptocurrency_id ORDER BY epoch_us(timestamp) RANGE 86399999999 PRECEDING
)
QUALIFY row_number() OVER (PARTITION BY cryptocurrency_id, timestamp) = 1
