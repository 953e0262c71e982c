SELECT
    poll_id, position, observed_at,
    id, rank, symbol, name, supply, max_supply, market_cap_usd, volume_usd_24hr, price_usd,
    change_percent_24hr, vwap_24hr, explorer
FROM $checked_quotes
WHERE bad_fields = ''
