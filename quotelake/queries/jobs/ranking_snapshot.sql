SELECT
    TIMESTAMP '2025-03-31 18:00:00' AS snapshot_date, id AS asset_id, symbol, name,
    (row_number() OVER (
        ORDER BY market_cap_usd DESC NULLS LAST, id
    ))::INTEGER AS rank_position,
    price_usd,
    market_cap_usd::DECIMAL(30, 2) AS market_cap_usd,
    volume_usd_24hr::DECIMAL(30, 2) AS volume_24hr,
    change_percent_24hr
FROM $todays_assets
