SELECT
    TIMESTAMP '2025-03-31 18:00:00' AS executed_at,
    (SELECT count(*) FROM assets) AS total_cryptocurrencies,
    count(*) AS total_price_records,
    (SELECT count(*) FROM $last_day_prices) AS records_last_24h,
    min(timestamp) AS oldest_kept
FROM price_history
