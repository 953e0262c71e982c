WITH counts AS (
    SELECT count(*) FILTER (change_24h > 0) AS assets_up, count(change_24h) AS known
    FROM $leading_assets
    WHERE place <= 50
)
SELECT
    assets_up,
    known - assets_up AS assets_down,
    (round_even(1000 * assets_up / known, 0) / 10)::DECIMAL(4, 1) AS up_share,
    (round_even(1000 * assets_down / known, 0) / 10)::DECIMAL(4, 1) AS down_share,
    CASE
        WHEN 100 * assets_up > 60 * known THEN 'optimistic'
        WHEN 100 * assets_up > 40 * known THEN 'neutral'
        ELSE 'pessimistic'
    END AS sentiment
FROM counts
WHERE known > 0
