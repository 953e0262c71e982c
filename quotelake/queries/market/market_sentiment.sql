SELECT
    TIMESTAMP '2025-03-31 18:00:00' AS analysis_date,
    count(id) AS total_analyzed,
    count(*) FILTER (change > 0) AS assets_up,
    count(*) FILTER (change < 0) AS assets_down,
    count(id) FILTER (coalesce(change, 0) = 0) AS assets_stable,
    ((assets_up * 100000 // greatest(total_analyzed, 1)) * 0.001)::DECIMAL(5, 2) AS positive_ratio,
    CASE
        WHEN positive_ratio > 60 THEN 'optimistic'
        WHEN positive_ratio > 40 THEN 'neutral'
        ELSE 'pessimistic'
    END AS sentiment_score,
    (((sum(abs(change)) * 10000)::HUGEINT * 10 // count(abs(change)))::DECIMAL(28, 0)
        * 0.00001)::DECIMAL(10, 4) AS avg_volatility,
    max(abs(change)) AS max_volatility
FROM (SELECT id, change_percent_24hr AS change FROM $todays_assets)
