WITH buckets AS $volatility_buckets
SELECT * FROM buckets WHERE section <> 'low'
UNION ALL BY NAME
SELECT section, 1 AS position, count(*) AS asset_count
FROM buckets
WHERE section = 'low'
GROUP BY section
UNION ALL BY NAME
SELECT 'summary' AS section, 1 AS position, * FROM $volatility_summary
