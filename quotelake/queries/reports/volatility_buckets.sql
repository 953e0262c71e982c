SELECT
    CASE WHEN abs(change_24h) > 10 THEN 'high' WHEN abs(change_24h) > 3 THEN 'medium' ELSE 'low' END
        AS section,
    (row_number() OVER (
        PARTITION BY section ORDER BY abs(change_24h) DESC NULLS LAST, place
    ))::INTEGER
        AS position,
    symbol, name, change_24h, direction
FROM $leading_assets
WHERE place <= 20
