SELECT
    id AS asset_id,
    TIMESTAMP '2025-03-31 18:00:00' AS analysis_date,
    symbol, name, price_usd, change_percent_24hr,
    CASE WHEN change_percent_24hr > 0 THEN 'gainer' ELSE 'loser' END AS movement_type,
    (row_number() OVER (
        PARTITION BY sign(change_percent_24hr) ORDER BY abs(change_percent_24hr) DESC, id
    ))::INTEGER AS rank_position,
    market_cap_usd::DECIMAL(30, 2) AS market_cap_usd,
    volume_usd_24hr::DECIMAL(30, 2) AS volume_24hr
FROM $todays_assets
WHERE change_percent_24hr <> 0
QUALIFY rank_position <= 5
