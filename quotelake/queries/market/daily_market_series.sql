WITH quotes AS (
    SELECT 'assets' AS basis, created_at::DATE AS trade_date, *
    FROM assets
    WHERE created_at BETWEEN TIMESTAMP '2025-03-01' AND TIMESTAMP '2025-03-31 18:00:00'
    UNION ALL BY NAME
    SELECT 'ticks' AS basis, observed_at::DATE AS trade_date, *
    FROM ticks
    WHERE observed_at BETWEEN TIMESTAMP '2025-03-01' AND TIMESTAMP '2025-03-31 18:00:00'
    QUALIFY row_number() OVER (PARTITION BY id, trade_date ORDER BY observed_at DESC, seq DESC) = 1
)
SELECT
    basis,
    trade_date,
    count(*) AS asset_count,
    avg(price_usd) AS avg_price,
    sum(market_cap_usd)::DECIMAL(30, 2) AS total_market_cap,
    avg(volume_usd_24hr) AS avg_volume,
    avg(change_percent_24hr) AS avg_change
FROM quotes
GROUP BY ALL
HAVING asset_count > 10
