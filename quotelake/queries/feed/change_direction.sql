SELECT
    id,
    symbol,
    exact AS change_percent_24hr,
    CASE WHEN exact > 0 THEN 'UP' WHEN exact < 0 THEN 'DOWN' ELSE 'STABLE' END AS direction,
    CASE WHEN shown > 0 THEN 'UP' WHEN shown < 0 THEN 'DOWN' ELSE 'STABLE' END AS reported_direction
FROM (SELECT *, change_percent_24hr AS exact, round(change_percent_24hr, 2) AS shown FROM assets)
