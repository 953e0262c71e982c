WITH peaks AS (
    SELECT *, max(price_usd) OVER (PARTITION BY cryptocurrency_id ORDER BY timestamp, id) AS peak
    FROM $placed_prices
    WHERE price_usd > 0
), falls AS (
    SELECT
        *,
        ((peak - price_usd) * 100000000)::HUGEINT / (peak * 100000000)::HUGEINT AS share_lost,
        min(timestamp) OVER (PARTITION BY cryptocurrency_id, peak) AS peak_at
    FROM peaks
)
SELECT
    cryptocurrency_id,
    100 * share_lost AS drawdown_percent,
    peak AS peak_price,
    peak_at,
    price_usd AS trough_price,
    timestamp AS trough_at
FROM falls
QUALIFY row_number() OVER (
    PARTITION BY cryptocurrency_id ORDER BY share_lost DESC, timestamp, id
) = 1
