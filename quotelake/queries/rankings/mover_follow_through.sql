SELECT
    mover.id, analysis_date, mover.symbol, movement_type,
    observed_at AS later_at,
    ticks.price_usd AS later_price,
    100 * (ticks.price_usd - mover.price_usd)::DOUBLE / nullif(mover.price_usd, 0) AS return_percent
FROM top_movers AS mover
LEFT JOIN ticks
    ON ticks.symbol = mover.symbol
    AND ticks.name = mover.name
    AND observed_at >= analysis_date + INTERVAL 24 HOUR
    AND observed_at < analysis_date + INTERVAL 48 HOUR
QUALIFY row_number() OVER (PARTITION BY mover.id ORDER BY observed_at, seq) = 1
