SELECT
    count(*) AS asset_count,
    (round_even(sum(abs(change_24h) * 100) / count(*), 0) / 100)::DECIMAL(10, 2) AS avg_volatility,
    max(abs(change_24h)) AS max_volatility
FROM $leading_assets
WHERE place <= 20 AND change_24h IS NOT NULL
HAVING asset_count > 0
