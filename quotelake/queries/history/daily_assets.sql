SELECT
    trade_date,
    id, rank, symbol, name, supply, max_supply, market_cap_usd, volume_usd_24hr, price_usd,
    change_percent_24hr, vwap_24hr, explorer, observed_at AS created_at, tick_count
FROM $closing_ticks
JOIN (
    SELECT id, observed_at::DATE AS trade_date, count(DISTINCT seq) AS tick_count
    FROM ticks
    GROUP BY ALL
) USING (id, trade_date)
