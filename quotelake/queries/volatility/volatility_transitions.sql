WITH classes AS (
    SELECT
        id,
        trade_date,
        CASE WHEN size > 10 THEN 'high' WHEN size > 3 THEN 'medium' ELSE 'low' END AS category
    FROM (SELECT *, abs(change_percent_24hr) AS size FROM $closing_ticks)
)
SELECT
    earlier.category AS from_category,
    later.category AS to_category,
    count(*) AS transitions,
    count(DISTINCT later.id) AS assets,
    count(*) / sum(count(*)) OVER (PARTITION BY earlier.category) AS share
FROM classes AS earlier
JOIN classes AS later ON later.id = earlier.id AND later.trade_date = earlier.trade_date + 1
GROUP BY earlier.category, later.category
