SELECT
    count(*) AS asset_count,
    max(created_at) AS last_update,
    (SELECT count(*) FROM price_history) AS history_count
FROM assets
