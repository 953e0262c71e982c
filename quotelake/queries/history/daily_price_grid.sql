WITH closes AS $daily_closes, grid AS (
    SELECT
        cryptocurrency_id,
        unnest(generate_series(min(trade_date), max(trade_date), INTERVAL 1 DAY))::DATE
            AS trade_date
    FROM closes
    GROUP BY cryptocurrency_id
)
SELECT grid.*, price_usd, (grid.trade_date - closes.trade_date)::INTEGER AS days_stale
FROM grid
ASOF JOIN closes
    ON grid.cryptocurrency_id = closes.cryptocurrency_id AND grid.trade_date >= closes.trade_date
