WITH neighbourhoods AS (
    SELECT *, list(price_usd) OVER (
        PARTITION BY cryptocurrency_id
        ORDER BY timestamp, id ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING
    ) AS prices
    FROM $placed_prices
)
SELECT id, cryptocurrency_id, timestamp, price_usd, list_sort(prices)[3] AS local_median
FROM neighbourhoods
WHERE len(prices) = 5
    AND local_median > 0
    AND (price_usd > 2 * local_median OR 2 * price_usd < local_median)
