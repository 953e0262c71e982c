WITH week AS $week_snapshots, moves AS (
    SELECT
        symbol,
        first(price_usd ORDER BY snapshot_date, rank_position NULLS LAST, id) AS opening,
        last(price_usd ORDER BY snapshot_date, rank_position NULLS LAST, id) AS closing,
        round(100 * (closing - opening)::DOUBLE / nullif(opening, 0), 12) AS move
    FROM week
    GROUP BY symbol
), figures AS (
    SELECT
        symbol,
        name,
        (((sum(price_usd) * 100000000)::HUGEINT * 10 // count(price_usd))::DECIMAL(28, 0)
            * 0.000000001)::DECIMAL(20, 8) AS avg_price,
        round(stddev_samp(price_usd) / nullif(avg(price_usd), 0), 12) AS variation,
        avg(volume_24hr) AS volume,
        count(*) AS days_analyzed
    FROM week
    GROUP BY symbol, name
)
SELECT
    (row_number() OVER (ORDER BY avg_price DESC NULLS FIRST, symbol, name NULLS LAST))::INTEGER
        AS position,
    symbol, name, avg_price,
    CASE WHEN move > 5 THEN 'bullish' WHEN move < -5 THEN 'bearish' ELSE 'sideways' END
        AS price_trend,
    CASE
        WHEN variation > 0.1 THEN 'high_volatility'
        WHEN variation > 0.05 THEN 'medium_volatility'
        ELSE 'low_volatility'
    END AS volatility_trend,
    CASE
        WHEN volume > 1000000 THEN 'high_volume'
        WHEN volume > 100000 THEN 'medium_volume'
        ELSE 'low_volume'
    END AS volume_trend,
    days_analyzed
FROM figures
JOIN moves USING (symbol)
WHERE days_analyzed >= 3
