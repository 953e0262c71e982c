WITH answers AS (
    SELECT DISTINCT
        lookup_id,
        observed_at,
        requested_id,
        json_extract(CASE WHEN json_valid(body) THEN body END, '$.data') AS quote
    FROM feed_lookups
    WHERE http_status < 400
)
SELECT
    lookup_id,
    observed_at,
    requested_id,
    quote ->> '$.id' AS id,
    quote ->> '$.rank' AS rank,
    quote ->> '$.symbol' AS symbol,
    quote ->> '$.name' AS name,
    quote ->> '$.supply' AS supply,
    quote ->> '$.maxSupply' AS max_supply,
    quote ->> '$.marketCapUsd' AS market_cap_usd,
    quote ->> '$.volumeUsd24Hr' AS volume_usd_24hr,
    quote ->> '$.priceUsd' AS price_usd,
    quote ->> '$.changePercent24Hr' AS change_percent_24hr,
    quote ->> '$.vwap24Hr' AS vwap_24hr,
    quote ->> '$.explorer' AS explorer
FROM answers
WHERE json_type(quote) = 'OBJECT'
