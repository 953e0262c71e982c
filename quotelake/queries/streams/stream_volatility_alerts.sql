SELECT
    id, trade_date, observed_at AS alert_at, symbol, price_usd, change_percent_24hr,
    CASE WHEN change_percent_24hr > 0 THEN 'UP' ELSE 'DOWN' END AS direction,
    count(*) OVER asset_day AS high_ticks,
    max(abs(change_percent_24hr)) OVER asset_day AS peak_abs_change
FROM (SELECT DISTINCT *, observed_at::DATE AS trade_date FROM ticks)
WHERE abs(change_percent_24hr) > 10
WINDOW asset_day AS (PARTITION BY id, trade_date)
QUALIFY row_number() OVER (asset_day ORDER BY observed_at, seq) = 1
