SELECT
    id, observed_at, symbol, name, price_usd, market_cap_usd, change_percent_24hr,
    CASE sign(change_percent_24hr) WHEN 1 THEN 'UP' WHEN -1 THEN 'DOWN' ELSE 'STABLE' END
        AS direction,
    count(*) OVER (PARTITION BY id) AS tick_count
FROM (SELECT DISTINCT * FROM ticks)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY observed_at DESC, seq DESC) = 1
