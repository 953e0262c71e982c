SELECT
    CASE WHEN change_24h > 5 THEN 'gainers' WHEN change_24h < -5 THEN 'losers' ELSE 'stable' END
        AS section,
    (row_number() OVER (
        PARTITION BY section ORDER BY abs(change_24h) DESC NULLS LAST, place
    ))::INTEGER
        AS position,
    symbol, name, change_24h
FROM $leading_assets
WHERE place <= 20
