SELECT
    CASE WHEN change_24h > 0 THEN 'gainers' ELSE 'losers' END AS section,
    (row_number() OVER (
        PARTITION BY section ORDER BY abs(change_24h) DESC NULLS LAST, place
    ))::INTEGER
        AS position,
    symbol, name, change_24h, market_cap_usd, volume_24h
FROM $leading_assets
WHERE place <= 50 AND change_24h IS NOT NULL
QUALIFY position <= 5
