WITH closing AS $closing_ticks, days AS (
    SELECT
        today.trade_date,
        count(*) AS constituents,
        sum(earlier.market_cap_usd::DOUBLE * 100 * (today.price_usd / earlier.price_usd - 1))
            / sum(earlier.market_cap_usd) AS weighted_change,
        sum(earlier.market_cap_usd::DOUBLE * (today.price_usd / earlier.price_usd))
            / sum(earlier.market_cap_usd) AS growth
    FROM closing AS today
    JOIN closing AS earlier ON earlier.id = today.id AND earlier.trade_date = today.trade_date - 1
    WHERE today.price_usd > 0 AND earlier.price_usd > 0 AND earlier.market_cap_usd > 0
    GROUP BY ALL
)
-- growth is 1 + weighted_change / 100, without the digits that this sum loses after a crash.
SELECT * EXCLUDE (growth), 100 * product(growth) OVER (ORDER BY trade_date) AS index_level
FROM days
