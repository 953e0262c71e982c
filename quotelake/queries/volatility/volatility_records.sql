SELECT DISTINCT
    seq, observed_at AS analysis_date, symbol, name, price_usd, change_percent_24hr,
    CASE WHEN size > 10 THEN 'high' WHEN size > 3 THEN 'medium' ELSE 'low' END
        AS volatility_category,
    size AS abs_change,
    market_cap_usd::DECIMAL(30, 2) AS market_cap_usd,
    volume_usd_24hr::DECIMAL(30, 2) AS volume_24hr
FROM (SELECT *, abs(change_percent_24hr) AS size FROM ticks)
