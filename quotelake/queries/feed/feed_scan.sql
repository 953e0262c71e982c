WITH lists AS (
    SELECT poll_id, observed_at, json_extract(document, '$.data[*]') AS quotes
    FROM $classified_polls
    WHERE status = 'ok'
), elements AS (
    SELECT poll_id, observed_at, unnest(quotes) AS quote, generate_subscripts(quotes, 1) AS place
    FROM lists
)
SELECT
    poll_id,
    place::INTEGER AS position,
    observed_at,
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
FROM elements
