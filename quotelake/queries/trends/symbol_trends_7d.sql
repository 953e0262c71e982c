WITH kept AS (
    SELECT *, coalesce(change_percent_24hr, 0) AS change, observed_at::DATE AS trade_date
    FROM ticks
    WHERE observed_at BETWEEN TIMESTAMP '2025-03-24 18:00:00' AND TIMESTAMP '2025-03-31 18:00:00'
    QUALIFY row_number() OVER (PARTITION BY id, trade_date ORDER BY observed_at DESC, seq DESC) = 1
)
SELECT
    symbol,
    last(name ORDER BY observed_at, seq) AS name,
    count(*) AS data_points,
    (round_even(sum(change * 10000) / (100 * count(*)), 0) / 100)::DECIMAL(10, 2) AS avg_change,
    CASE
        WHEN sum(change) > 5 * count(*) THEN 'surging'
        WHEN sum(change) > 0 THEN 'rising'
        WHEN sum(change) < -5 * count(*) THEN 'falling'
        ELSE 'flat'
    END AS trend
FROM kept
GROUP BY symbol
