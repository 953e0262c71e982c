SELECT
    id,
    date_trunc('hour', observed_at) AS hour_start,
    first(price_usd ORDER BY observed_at, seq) AS open_price,
    max(price_usd) AS high_price,
    min(price_usd) AS low_price,
    last(price_usd ORDER BY observed_at, seq) AS close_price,
    count(DISTINCT seq) AS tick_count
FROM ticks
GROUP BY ALL
