WITH latest AS (
    SELECT *, count(poll_id) OVER (PARTITION BY id) AS appended
    FROM $asset_candidates
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY created_at DESC NULLS LAST, is_quote DESC, poll_id DESC, position DESC
    ) = 1
)
SELECT
    id, rank, symbol, name, supply, max_supply, market_cap_usd, volume_usd_24hr, price_usd,
    change_percent_24hr, vwap_24hr, explorer, created_at,
    appended + (SELECT count(*) FROM price_history WHERE cryptocurrency_id = latest.id)
        AS history_rows
FROM latest
