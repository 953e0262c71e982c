SELECT
    count(*) AS total_assets,
    avg(volume_usd_24hr) AS avg_volume,
    max(volume_usd_24hr) AS max_volume,
    min(volume_usd_24hr) AS min_volume,
    sum(volume_usd_24hr)::DECIMAL(30, 2) AS total_volume,
    TIMESTAMP '2025-03-31 18:00:00' AS report_time
FROM $todays_assets
WHERE volume_usd_24hr IS NOT NULL
