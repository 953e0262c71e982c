WITH ranked AS (
    SELECT
        trade_date,
        id,
        market_cap_usd AS cap,
        row_number() OVER by_cap AS place,
        sum(market_cap_usd) OVER by_cap AS held,
        sum(market_cap_usd) OVER (PARTITION BY trade_date) AS total
    FROM $closing_ticks
    WHERE market_cap_usd > 0
    WINDOW by_cap AS (PARTITION BY trade_date ORDER BY market_cap_usd DESC, id)
)
SELECT
    trade_date,
    count(*) AS asset_count,
    sum(cap)::DECIMAL(30, 2) AS total_market_cap,
    min(id) FILTER (place = 1) AS leader_id,
    100 * max(cap)::DOUBLE / sum(cap) AS leader_share,
    100 * (sum(cap) FILTER (place <= 10))::DOUBLE / sum(cap) AS top10_share,
    count(*) FILTER (held * 10 < total * 9) + 1 AS assets_for_90
FROM ranked
GROUP BY ALL
