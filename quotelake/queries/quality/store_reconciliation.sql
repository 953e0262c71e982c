WITH newest AS (
    SELECT *, count(*) OVER (PARTITION BY cryptocurrency_id) AS records
    FROM price_history
    WHERE cryptocurrency_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY cryptocurrency_id ORDER BY timestamp DESC NULLS LAST, id DESC
    ) = 1
)
SELECT
    coalesce(assets.id, cryptocurrency_id) AS asset_id,
    coalesce(records, 0) AS history_rows,
    timestamp AS last_timestamp,
    newest.price_usd AS last_price,
    CASE
        WHEN assets.id IS NULL THEN 'missing_asset'
        WHEN newest.id IS NULL THEN 'missing_history'
        WHEN created_at IS DISTINCT FROM timestamp THEN 'time_differs'
        WHEN assets.price_usd IS DISTINCT FROM newest.price_usd
            OR assets.market_cap_usd IS DISTINCT FROM newest.market_cap_usd
            OR assets.volume_usd_24hr IS DISTINCT FROM newest.volume_usd_24hr THEN 'values_differ'
        ELSE 'consistent'
    END AS status
FROM assets
FULL JOIN newest ON assets.id = cryptocurrency_id
