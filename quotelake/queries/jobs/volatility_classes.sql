SELECT
    id AS asset_id,
    TIMESTAMP '2025-03-31 18:00:00' AS analysis_date,
    symbol, name, price_usd, change_percent_24hr,
    CASE WHEN size > 10 THEN 'high' WHEN size > 3 THEN 'medium' ELSE 'low' END
        AS volatility_category,
    size::DECIMAL(10, 4) AS abs_change,
    market_cap_usd::DECIMAL(30, 2) AS market_cap_usd,
    volume_usd_24hr::DECIMAL(30, 2) AS volume_24hr
FROM (SELECT *, coalesce(abs(change_percent_24hr), 0) AS size FROM $todays_assets)
