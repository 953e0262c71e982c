WITH offered AS (
    SELECT id, price_usd, market_cap_usd, volume_usd_24hr, observed_at, 'feed' AS origin,
        [1, poll_id, position] AS precedence
    FROM $normalize_ticks
    UNION ALL
    SELECT DISTINCT id, price_usd, market_cap_usd, volume_usd_24hr, observed_at, 'tick', [2, seq]
    FROM ticks
),
winners AS (
    SELECT id AS asset_id, price_usd, observed_at AS created_at, origin
    FROM (
        FROM offered
        UNION ALL
        SELECT id, price_usd, NULL, NULL, created_at, 'stored', [0] FROM assets
    )
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY observed_at DESC NULLS LAST, precedence DESC
    ) = 1
),
quotes AS (
    SELECT id AS asset_id, observed_at, count(origin) AS appended,
        CASE WHEN observed_at IS NULL THEN count(*) ELSE 1 END AS staying,
        count(*) - staying AS copies
    FROM (
        FROM offered
        UNION ALL
        SELECT cryptocurrency_id, price_usd, market_cap_usd, volume_usd_24hr, timestamp, NULL, NULL
        FROM price_history
    )
    WHERE id IS NOT NULL
    GROUP BY id, observed_at, price_usd, market_cap_usd, volume_usd_24hr
),
counts AS (
    SELECT asset_id, sum(appended) AS appended, sum(copies) AS copies, sum(staying) AS cleaned,
        count(*) FILTER (observed_at < TIMESTAMP '2025-03-01 18:00') AS expired,
        count(DISTINCT observed_at::DATE) AS bars, count(observed_at) AS bar_records
    FROM quotes
    GROUP BY asset_id
)
SELECT
    asset_id, price_usd, created_at, origin,
    coalesce(appended, 0)::BIGINT AS rows_appended,
    coalesce(copies, 0)::BIGINT AS copies_removed,
    coalesce(expired, 0) AS rows_expired,
    coalesce(cleaned - expired, 0)::BIGINT AS rows_kept,
    coalesce(bars, 0) AS bars,
    coalesce(bar_records, 0) AS bar_records
FROM winners FULL JOIN counts USING (asset_id)
