SELECT
    side,
    (row_number() OVER (
        PARTITION BY side
        ORDER BY change_percent_24hr * CASE side WHEN 'best' THEN -1 ELSE 1 END, id
    ))::INTEGER AS position,
    symbol,
    name,
    change_percent_24hr::DECIMAL(10, 2) AS change_percent,
    price_usd::DECIMAL(20, 4) AS price_usd
FROM (SELECT *, unnest(['best', 'worst']) AS side FROM assets)
WHERE change_percent_24hr IS NOT NULL
QUALIFY position <= 10
