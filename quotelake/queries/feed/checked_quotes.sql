WITH typed AS (
    SELECT
        '^ *([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?) *$' AS number,
        sent, poll_id, position, observed_at, id, symbol, name, explorer,
        try_cast(regexp_extract(rank, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS rank,
        try_cast(regexp_extract(supply, number, 1) AS DECIMAL(20, 8)) AS supply,
        try_cast(regexp_extract(max_supply, number, 1) AS DECIMAL(20, 8)) AS max_supply,
        try_cast(regexp_extract(market_cap_usd, number, 1) AS DECIMAL(20, 2)) AS market_cap_usd,
        try_cast(regexp_extract(volume_usd_24hr, number, 1) AS DECIMAL(20, 2)) AS volume_usd_24hr,
        try_cast(regexp_extract(price_usd, number, 1) AS DECIMAL(20, 8)) AS price_usd,
        try_cast(regexp_extract(change_percent_24hr, number, 1) AS DECIMAL(10, 4))
            AS change_percent_24hr,
        try_cast(regexp_extract(vwap_24hr, number, 1) AS DECIMAL(20, 8)) AS vwap_24hr
    FROM $feed_scan AS sent
)
SELECT *, concat_ws(
    ',',
    CASE WHEN change_percent_24hr IS NULL AND sent.change_percent_24hr <> ''
        THEN 'changePercent24Hr' END,
    CASE WHEN length(explorer) > 255 THEN 'explorer' END,
    CASE WHEN id IS NULL OR length(id) > 50 THEN 'id' END,
    CASE WHEN market_cap_usd IS NULL AND sent.market_cap_usd <> '' THEN 'marketCapUsd' END,
    CASE WHEN max_supply IS NULL AND sent.max_supply <> '' THEN 'maxSupply' END,
    CASE WHEN name IS NULL OR length(name) > 100 THEN 'name' END,
    CASE WHEN price_usd IS NULL THEN 'priceUsd' END,
    CASE WHEN rank IS NULL AND sent.rank <> '' THEN 'rank' END,
    CASE WHEN supply IS NULL AND sent.supply <> '' THEN 'supply' END,
    CASE WHEN symbol IS NULL OR length(symbol) > 20 THEN 'symbol' END,
    CASE WHEN volume_usd_24hr IS NULL AND sent.volume_usd_24hr <> '' THEN 'volumeUsd24Hr' END,
    CASE WHEN vwap_24hr IS NULL AND sent.vwap_24hr <> '' THEN 'vwap24Hr' END
) AS bad_fields
FROM typed
