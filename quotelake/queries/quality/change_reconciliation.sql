WITH instants AS (
    SELECT cryptocurrency_id, timestamp, arg_max(price_usd, id) AS base_price
    FROM $placed_prices
    GROUP BY ALL
)
SELECT
    seq, id, observed_at,
    change_percent_24hr AS reported_change,
    timestamp AS base_timestamp,
    base_price,
    100 * (price_usd - base_price)::DOUBLE / nullif(base_price, 0) AS computed_change
FROM (SELECT DISTINCT *, observed_at - INTERVAL 24 HOUR AS day_earlier FROM ticks)
ASOF LEFT JOIN instants ON id = cryptocurrency_id AND day_earlier >= timestamp
