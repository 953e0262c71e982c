SELECT
    'trends' AS section,
    (row_number() OVER (ORDER BY symbol))::INTEGER AS position,
    symbol,
    first(name ORDER BY created_at DESC, id) AS name,
    (round_even(sum(change * 10000) / (100 * count(*)), 0) / 100)::DECIMAL(10, 2) AS avg_change,
    CASE
        WHEN sum(change) > 5 * count(*) THEN 'surging'
        WHEN sum(change) > 0 THEN 'rising'
        WHEN sum(change) < -5 * count(*) THEN 'falling'
        ELSE 'flat'
    END AS trend
FROM (SELECT *, coalesce(change_percent_24hr, 0) AS change FROM assets)
WHERE created_at BETWEEN TIMESTAMP '2025-03-24 18:00:00' AND TIMESTAMP '2025-03-31 18:00:00'
GROUP BY symbol
QUALIFY position <= 10
UNION ALL BY NAME
SELECT * FROM $report_totals
