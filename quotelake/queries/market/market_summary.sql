SELECT
    count(*) AS total_assets,
    sum(market_cap_usd)::DECIMAL(30, 2) AS total_market_cap,
    sum(volume_usd_24hr)::DECIMAL(30, 2) AS total_volume,
    avg(change_percent_24hr) AS avg_change,
    TIMESTAMP '2025-03-31 18:00:00' AS report_time
FROM $todays_assets
