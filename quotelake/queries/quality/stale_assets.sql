WITH fresh AS (SELECT id, rank FROM assets WHERE created_at > TIMESTAMP '2025-03-30 18:00:00')
SELECT
    id, symbol, rank, market_cap_usd,
    created_at AS last_update,
    (DATE '2025-03-31' - created_at::DATE)::INTEGER AS days_stale,
    EXISTS (SELECT 1 FROM fresh WHERE fresh.rank = assets.rank) AS rank_reassigned
FROM assets
WHERE id NOT IN (SELECT id FROM fresh)
