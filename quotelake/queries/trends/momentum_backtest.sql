WITH closes AS (
    SELECT id, trade_date, price_usd,
        sum(change_percent_24hr) OVER week AS total, count(change_percent_24hr) OVER week AS changes
    FROM $closing_ticks
    WINDOW week AS (PARTITION BY id ORDER BY trade_date RANGE INTERVAL 7 DAYS PRECEDING)
),
members AS (
    SELECT
        today.trade_date,
        row_number() OVER (day ORDER BY today.total * (840 // today.changes) DESC, today.id) AS place,
        count(*) OVER day AS assets,
        100 * (next.price_usd - today.price_usd)::DOUBLE / today.price_usd::DOUBLE AS earned,
        next.price_usd::DOUBLE / today.price_usd::DOUBLE AS ratio
    FROM closes AS today
    LEFT JOIN closes AS next
        ON next.id = today.id AND next.trade_date = today.trade_date + 1 AND next.price_usd > 0
    WHERE today.changes >= 3 AND today.price_usd > 0
        AND today.trade_date < (SELECT max(observed_at)::DATE FROM ticks)
    WINDOW day AS (PARTITION BY today.trade_date)
),
portfolios AS (
    SELECT trade_date, (10 * (place - 1) // assets + 1)::INTEGER AS decile, count(*) AS members,
        count(earned) AS priced_members, coalesce(avg(earned), 0) AS mean_return,
        coalesce(avg(ratio), 1) AS growth
    FROM members
    GROUP BY trade_date, decile
)
SELECT * EXCLUDE (growth),
    100 * product(growth) OVER (PARTITION BY decile ORDER BY trade_date) AS equity
FROM portfolios
