SELECT 'stored' AS origin, id AS origin_id, * FROM price_history
UNION ALL
SELECT
    'tick', seq, (SELECT coalesce(max(id), 0) FROM price_history) + seq - min(seq) OVER () + 1,
    id, price_usd, market_cap_usd, volume_usd_24hr, observed_at
FROM (SELECT DISTINCT * FROM ticks)
