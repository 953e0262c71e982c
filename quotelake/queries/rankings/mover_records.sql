SELECT DISTINCT
    seq, observed_at AS analysis_date, symbol, name, price_usd, change_percent_24hr,
    CASE WHEN change_percent_24hr > 0 THEN 'gainer' ELSE 'loser' END AS movement_type,
    rank AS rank_position,
    market_cap_usd::DECIMAL(30, 2) AS market_cap_usd,
    volume_usd_24hr::DECIMAL(30, 2) AS volume_24hr
FROM ticks
